-- The rows of `records` with NaN as null, each <name>_date parsed as <name>_at, and the unit flag.
SELECT
  * REPLACE (
    if(isnan(community_reporting_area_number), NULL, community_reporting_area_number)
      AS community_reporting_area_number,
    if(isnan(council_district), NULL, council_district) AS council_district,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(quarter_final), NULL, quarter_final) AS quarter_final,
    if(isnan(development_site_square_feet), NULL, development_site_square_feet)
      AS development_site_square_feet
  ),
  try_strptime(
    regexp_extract(
      COLUMNS('^(.*)_date$'), '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}) *$', 1
    ),
    ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']
  ) AS "\1_at",
  coalesce(
    net_units_permitted <> new_units_permitted::BIGINT - demolished_units_permitted, true
  ) AS unit_mismatch,
  coalesce(
    permit_number IS NOT NULL AND project_address IS NOT NULL
    AND zoning_primary_zone IS NOT NULL AND zoning_report_zone IS NOT NULL
    AND permit_stage IS NOT NULL AND type_of_permit IS NOT NULL
    AND length(type_of_dwelling_unit) <= 100 AND length(type_of_dwelling_unit_per_code) <= 50,
    false
  ) AS complete
FROM records
