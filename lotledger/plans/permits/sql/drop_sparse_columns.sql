SELECT
  row_number() OVER (ORDER BY min(cells.position))::INTEGER AS position,
  column_name,
  count(*) - count(cell) AS missing_count,
  count(*) AS row_count
FROM ({{export_cells}}) AS cells
GROUP BY column_name
HAVING missing_count <= 1000
  OR column_name IN ('objectid', 'permit_number', 'application_date', 'issued_date', 'final_date')
