WITH supply AS (
  SELECT region, year(price_month) AS price_year, sum(net_units) AS units
  FROM ({{permits_vs_prices_monthly}})
  GROUP BY ALL
),
prices AS (SELECT region, price_year, avg(price) AS y FROM ({{regional_prices}}) GROUP BY ALL),
years AS (
  SELECT *, if(y IS NULL, NULL, units) AS x FROM supply JOIN prices USING (region, price_year)
)
SELECT
  region,
  count(y)::INTEGER AS year_count,
  coalesce(sum(x), 0)::BIGINT AS net_units,
  {{pearson_r}}
FROM years
GROUP BY ALL
