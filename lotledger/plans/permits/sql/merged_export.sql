-- The export with the updates appended in order, each once. It stands in for permits_raw.
FROM main.permits_raw
UNION ALL BY NAME
SELECT
  * EXCLUDE (update_id, changed_at),
  (SELECT coalesce(max(objectid), 0) FROM main.permits_raw)
    + dense_rank() OVER (ORDER BY update_id) AS objectid
FROM permit_updates
QUALIFY row_number() OVER (PARTITION BY update_id) = 1
