-- The month cells of the named regions. The price is null unless it is finite.
SELECT
  lower(trim(region, ' ')) AS region,
  price_date::DATE AS price_month,
  price_year,
  if(isfinite(price), price, NULL) AS price
FROM ({{prices_long}})
WHERE trim(region, ' ') <> '' AND price_date IS NOT NULL
