SELECT
  permit_number,
  if(permit_number IS NULL, 'null_key', 'duplicate') AS violation,
  count(*) AS row_count,
  min(objectid) AS first_objectid,
  max(objectid) AS last_objectid
FROM permits_raw
GROUP BY permit_number
HAVING row_count > 1 OR permit_number IS NULL
