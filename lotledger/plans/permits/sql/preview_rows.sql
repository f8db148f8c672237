SELECT
  side,
  row_number() OVER (PARTITION BY side ORDER BY objectid)::INTEGER AS position,
  objectid, permit_number, permit_stage, project_address, issued_date, new_units_permitted
FROM (
  (SELECT 'head' AS side, * FROM permits_raw ORDER BY objectid LIMIT 5)
  UNION ALL
  (SELECT 'tail' AS side, * FROM permits_raw ORDER BY objectid DESC LIMIT 5)
)
