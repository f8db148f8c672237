SELECT
  column_name,
  max(occurrences) = 1 AS is_unique,
  count(*) AS distinct_count,
  count(*) FILTER (occurrences > 1) AS repeated_values,
  max(occurrences) AS max_occurrences
FROM (SELECT column_name, cell, count(*) AS occurrences FROM ({{export_cells}}) GROUP BY ALL)
GROUP BY ALL
