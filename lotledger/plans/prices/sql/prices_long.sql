SELECT
  region,
  header,
  try_strptime(header, '%B_%Y') AS price_date,
  if(isnan(cell), NULL, cell) AS price,
  year(price_date)::INTEGER AS price_year
FROM median_prices
UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(* EXCLUDE region)))
