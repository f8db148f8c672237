WITH cells AS (
  SELECT (file_id, line_no) AS id, column_name, if(isfinite(cell), cell, NULL) AS value
  FROM ({{transactions_csv_ingest}})
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^(v[0-9]+|amount|class)$')))
),
matrix AS ({{cell_correlations}}),
ranks AS (
  SELECT column_name AS name, row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS place
  FROM matrix
  WHERE row_name = 'class'
  QUALIFY place <= 15
)
SELECT
  row_name, column_name, down.place::INTEGER AS row_rank, across.place::INTEGER AS column_rank, r
FROM matrix
JOIN ranks AS down ON down.name = row_name
JOIN ranks AS across ON across.name = column_name
