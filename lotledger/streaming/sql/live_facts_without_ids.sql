-- The streamed fact table with one label from each dimension in place of the surrogate keys.
SELECT
  permit_number,
  update_id,
  lower(project_address) AS project_address,
  lower(zoning_primary_zone) AS zoning_primary_zone,
  lower(type_of_dwelling_unit) AS type_of_dwelling_unit,
  lower(permit_stage) AS permit_stage,
  net_units_permitted
FROM ({{standing_updates}})
WHERE complete
