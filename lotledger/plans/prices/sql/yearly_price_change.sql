WITH months AS (
  SELECT region, price_year, price_month, avg(price) AS price
  FROM ({{regional_prices}})
  WHERE price IS NOT NULL
  GROUP BY ALL
),
years AS (
  SELECT region, price_year, count(*)::INTEGER AS months_priced, median(price) AS median_price
  FROM months
  GROUP BY ALL
)
SELECT years.*, years.median_price / nullif(earlier.median_price, 0) AS ratio_to_prior
FROM years
LEFT JOIN years AS earlier
  ON earlier.region = years.region AND earlier.price_year = years.price_year - 1
