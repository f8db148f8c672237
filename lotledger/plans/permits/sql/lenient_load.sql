WITH updates AS (
  SELECT *, community_reporting_area_number AS area FROM ({{typed_updates}})
)
SELECT
  update_id,
  left(type_of_dwelling_unit, 100) AS dwelling_unit_type,
  left(type_of_dwelling_unit_per_code, 50) AS dwelling_unit_type_code,
  left(condo_parcel_or_plat_y_n, 1) AS condo_parcel_or_plat,
  (sign(area) * least(abs(area), 999.99e0))::VARCHAR::DECIMAL(5, 2)
    AS community_reporting_area_number,
  (sign(longitude) * least(abs(longitude), 999.9999999e0))::VARCHAR::DECIMAL(10, 7) AS longitude,
  (sign(latitude) * least(abs(latitude), 999.9999999e0))::VARCHAR::DECIMAL(10, 7) AS latitude,
  len(list_filter(
    [
      length(type_of_dwelling_unit) > 100,
      length(type_of_dwelling_unit_per_code) > 50,
      length(condo_parcel_or_plat_y_n) > 1,
      abs(area) >= 999.995e0,
      abs(longitude) >= 999.99999995e0,
      abs(latitude) >= 999.99999995e0
    ],
    lambda altered: altered
  ))::INTEGER AS warning_count
FROM updates
