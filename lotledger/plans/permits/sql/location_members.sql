-- The location dimension without its ids.
WITH members AS (
  SELECT
    min(project_address) AS project_address,
    min(neighborhood) AS neighborhood,
    min(community_reporting_area) AS community_reporting_area,
    community_reporting_area_number,
    council_district,
    min(urban_village_name) AS urban_village_name,
    min(urban_village_type) AS urban_village_type,
    longitude,
    latitude
  FROM ({{staged_permits}})
  GROUP BY
    lower(project_address), lower(neighborhood), lower(community_reporting_area),
    community_reporting_area_number, council_district, lower(urban_village_name),
    lower(urban_village_type), longitude, latitude
)
SELECT
  * REPLACE (
    try_cast(community_reporting_area_number::VARCHAR AS DECIMAL(5, 2))
      AS community_reporting_area_number,
    try_cast(council_district AS INTEGER) AS council_district,
    try_cast(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
    try_cast(latitude::VARCHAR AS DECIMAL(10, 7)) AS latitude
  ),
  (
    length(project_address) > 255 OR length(neighborhood) > 100
    OR length(community_reporting_area) > 100 OR length(urban_village_name) > 100
    OR length(urban_village_type) > 100 OR abs(community_reporting_area_number) >= 999.995e0
    OR council_district NOT BETWEEN -2147483648 AND 2147483647
    OR abs(longitude) >= 999.99999995e0 OR abs(latitude) >= 999.99999995e0
  ) IS NOT TRUE AS fits
FROM members
