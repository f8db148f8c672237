SELECT
  strftime(issued_at, '%Y-%m') AS year_month,
  count(*) AS permit_count,
  coalesce(sum(new_units_permitted), 0)::BIGINT AS new_units
FROM ({{standing_updates}})
GROUP BY ALL
