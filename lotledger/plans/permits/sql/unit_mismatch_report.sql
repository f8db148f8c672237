SELECT
  objectid, permit_number, new_units_permitted, demolished_units_permitted, net_units_permitted,
  if(difference IS NULL, 'missing', 'arithmetic') AS problem,
  difference
FROM (
  SELECT
    *, net_units_permitted::BIGINT - new_units_permitted + demolished_units_permitted AS difference
  FROM permits_raw
)
WHERE difference IS DISTINCT FROM 0
