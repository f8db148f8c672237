SELECT
  column_name, pair_count, r,
  row_number() OVER (ORDER BY r DESC NULLS LAST, column_name)::INTEGER AS position
FROM ({{correlation_matrix}})
WHERE row_name = 'class'
