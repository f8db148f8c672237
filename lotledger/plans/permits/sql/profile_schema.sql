WITH transaction_columns AS (
  SELECT row_number() OVER ()::INTEGER AS position, column_name, column_type
  FROM (DESCRIBE card_transactions)
),
transaction_cells AS (
  FROM (SELECT nullif(COLUMNS(*)::VARCHAR, 'nan') FROM card_transactions)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
cells AS (
  SELECT 'permits_raw' AS table_name, * FROM ({{export_cells}})
  UNION ALL BY NAME
  SELECT 'card_transactions' AS table_name, *
  FROM transaction_cells
  JOIN transaction_columns USING (column_name)
)
SELECT
  table_name,
  position,
  column_name,
  lower(CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    ELSE column_type END)
    AS data_type,
  count(cell) AS non_null_count,
  count(*) AS row_count,
  max(position) OVER (PARTITION BY table_name) AS column_count
FROM cells
GROUP BY table_name, position, column_name, column_type
