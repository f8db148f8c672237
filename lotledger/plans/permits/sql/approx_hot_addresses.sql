SELECT
  lower(project_address) AS project_address,
  count(*) AS approx_rows,
  sum(count(*)) OVER ()::BIGINT AS total_rows
FROM permits_raw
WHERE project_address IS NOT NULL
GROUP BY 1
QUALIFY approx_rows * 100 >= total_rows
