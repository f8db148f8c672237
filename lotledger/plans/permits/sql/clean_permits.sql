SELECT
  permit_number, permit_stage, type_of_permit, project_address, neighborhood,
  community_reporting_area, community_reporting_area_number,
  council_district::BIGINT AS council_district,
  urban_village_name, urban_village_type, comp_plan_name, comp_plan_type, longitude, latitude,
  zoning_primary_zone, zoning_category, zoning_class AS zoning_classification, zoning_all_zones,
  zoning_report_zone AS zoning_reported_zone,
  new_units_permitted, demolished_units_permitted, net_units_permitted, sleeping_rooms_permitted,
  type_of_dwelling_unit AS dwelling_unit_type,
  type_of_dwelling_unit_per_code AS dwelling_unit_type_code,
  condo_parcel_or_plat_y_n AS condo_parcel_or_plat,
  unit_mismatch,
  application_at AS application_date,
  issued_at AS permit_issued_date,
  final_at AS permit_final_date,
  quarter_issued::BIGINT AS quarter_issued,
  quarter_final::BIGINT AS quarter_final,
  try_cast(COLUMNS('^(census_block|geoid)') AS HUGEINT)::VARCHAR,
  source,
  development_site_square_feet AS development_site_sqft
FROM ({{staged_permits}})
