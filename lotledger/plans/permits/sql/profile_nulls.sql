WITH stored AS (
  SELECT column_name, count(*) - count(cell) AS missing, count(*) AS row_count
  FROM ({{export_cells}})
  GROUP BY ALL
),
unreadable AS (
  FROM ({{profile_dates}})
  WHERE column_name IN ('application_date', 'issued_date', 'final_date')
)
SELECT
  column_name,
  missing + coalesce(bad_count, 0) AS missing_count,
  missing_count / row_count AS missing_share,
  rank() OVER (ORDER BY missing_count DESC)::INTEGER AS missing_rank
FROM stored
LEFT JOIN unreadable USING (column_name)
