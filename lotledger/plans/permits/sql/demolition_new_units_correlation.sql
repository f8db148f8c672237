WITH neighborhoods AS (
  SELECT
    lower(zoning_class) AS zoning_classification,
    lower(neighborhood),
    coalesce(sum(demolished_units_permitted), 0) AS x,
    coalesce(sum(new_units_permitted), 0) AS y
  FROM ({{staged_permits}})
  WHERE neighborhood IS NOT NULL
  GROUP BY ALL
)
SELECT
  zoning_classification,
  count(*) AS neighborhood_count,
  sum(x)::BIGINT AS total_demolitions,
  sum(y)::BIGINT AS total_new_units,
  {{pearson_r}}
FROM neighborhoods
GROUP BY ALL
