WITH spans AS (
  SELECT
    year(issued_at)::INTEGER AS issue_year,
    lower(type_of_permit) AS type_of_permit,
    issued_at::DATE - application_at::DATE AS review,
    final_at::DATE - issued_at::DATE AS build
  FROM ({{staged_permits}})
)
SELECT
  issue_year,
  type_of_permit,
  count(*) AS permit_count,
  count(*) FILTER (review >= 0) AS review_count,
  quantile_cont(review, 0.5) FILTER (review >= 0) AS review_median_days,
  quantile_cont(review, 0.9) FILTER (review >= 0) AS review_p90_days,
  count(*) FILTER (build >= 0) AS build_count,
  quantile_cont(build, 0.5) FILTER (build >= 0) AS build_median_days
FROM spans
GROUP BY ALL
