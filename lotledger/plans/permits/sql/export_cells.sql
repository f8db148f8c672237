-- Every cell of the export as text, with its column's position and type. NaN is null.
WITH columns AS (
  SELECT row_number() OVER ()::INTEGER AS position, column_name, column_type
  FROM (DESCRIBE permits_raw)
),
cells AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM permits_raw)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
  position,
  column_name,
  column_type,
  if(column_type = 'DOUBLE', if(isnan(cell::DOUBLE), NULL, cell::DOUBLE + 0)::VARCHAR, cell)
    AS cell
FROM cells
JOIN columns USING (column_name)
