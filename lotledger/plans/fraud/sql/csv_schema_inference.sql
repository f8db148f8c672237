WITH fields AS ({{csv_fields}}),
header AS (
  SELECT position, field AS column_name
  FROM fields
  WHERE line_no = 1 AND file_id = (SELECT min(file_id) FROM transaction_files WHERE content <> '')
),
counted AS (
  FROM fields
  WHERE line_no > 1 AND field_count = 31
  QUALIFY NOT bool_or(position = 1 AND field = 'id') OVER (PARTITION BY file_id, line_no)
)
SELECT
  position,
  column_name,
  CASE
    WHEN bool_or(kind = 'text') THEN 'string'
    WHEN bool_or(kind = 'decimal') THEN 'double'
    WHEN bool_or(kind = 'integer') THEN 'bigint'
    ELSE 'string'
  END AS inferred_type,
  count(*) FILTER (kind = 'empty') AS empty_count,
  count(*) FILTER (kind = 'integer') AS integer_count,
  count(*) FILTER (kind = 'decimal') AS decimal_count,
  count(*) FILTER (kind = 'text') AS text_count
FROM header
LEFT JOIN counted USING (position)
GROUP BY position, column_name
