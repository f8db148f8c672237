WITH texts AS (
  UNPIVOT permits_raw
  ON project_address, neighborhood, community_reporting_area, urban_village_name,
    urban_village_type, zoning_all_zones, type_of_permit, zoning_primary_zone, zoning_category,
    zoning_class, zoning_report_zone, permit_stage, source
  INTO NAME column_name VALUE text
),
numbers AS (
  UNPIVOT permits_raw
  ON longitude, latitude, community_reporting_area_number
  INTO NAME column_name VALUE number
)
SELECT
  objectid, column_name, 'too_long' AS problem, length(text)::INTEGER AS text_length,
  NULL::DOUBLE AS number_value
FROM texts
WHERE length(text) > CASE
  WHEN column_name = 'project_address' THEN 255
  WHEN column_name IN (
    'zoning_primary_zone', 'zoning_category', 'zoning_class', 'zoning_report_zone',
    'permit_stage', 'source'
  ) THEN 50
  ELSE 100
END
UNION ALL
SELECT objectid, column_name, 'out_of_range', NULL, number
FROM numbers
WHERE NOT isnan(number)
  AND abs(number) >= if(column_name LIKE '%number', 999.995e0, 999.99999995e0)
