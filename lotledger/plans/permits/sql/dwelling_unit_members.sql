-- The dwelling dimension without its ids.
SELECT
  left(min(type_of_dwelling_unit), 100) AS dwelling_unit_type,
  left(min(type_of_dwelling_unit_per_code), 50) AS dwelling_unit_type_code,
  left(min(condo_parcel_or_plat_y_n), 1) AS condo_parcel_or_plat
FROM ({{staged_permits}})
GROUP BY
  lower(type_of_dwelling_unit), lower(type_of_dwelling_unit_per_code),
  lower(condo_parcel_or_plat_y_n)
