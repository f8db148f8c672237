WITH permits AS (
  SELECT
    lower(trim(neighborhood, ' ')) AS region,
    date_trunc('month', issued_at)::DATE AS price_month,
    objectid,
    net_units_permitted
  FROM ({{staged_permits}})
),
prices AS (
  SELECT region, price_month, avg(price) AS price
  FROM ({{regional_prices}})
  SEMI JOIN permits USING (region)
  GROUP BY ALL
)
SELECT
  region, price_month, price,
  count(objectid) AS permit_count,
  coalesce(sum(net_units_permitted), 0)::BIGINT AS net_units
FROM prices
LEFT JOIN permits USING (region, price_month)
GROUP BY ALL
