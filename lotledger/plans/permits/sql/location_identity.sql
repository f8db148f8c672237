-- The values that make a row's location what it is, as one expression.
{
  project_address: lower(project_address),
  neighborhood: lower(neighborhood),
  area: lower(community_reporting_area),
  area_number: community_reporting_area_number,
  district: council_district,
  village: lower(urban_village_name),
  village_type: lower(urban_village_type),
  longitude: longitude,
  latitude: latitude
}
