WITH staged AS ({{staged_permits}}),
stages AS (
  SELECT 'raw' AS stage, * FROM permits_raw
  UNION ALL BY NAME SELECT 'staging' AS stage, * FROM staged
  UNION ALL BY NAME SELECT if(complete, 'facts', 'rejects') AS stage, * FROM staged
)
SELECT
  stage,
  count(objectid) AS row_count,
  coalesce(sum(new_units_permitted), 0)::BIGINT AS new_units,
  coalesce(sum(demolished_units_permitted), 0)::BIGINT AS demolished_units
FROM unnest(['raw', 'staging', 'facts', 'rejects']) AS names (stage)
LEFT JOIN stages USING (stage)
GROUP BY ALL
