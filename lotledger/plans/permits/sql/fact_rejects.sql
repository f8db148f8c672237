SELECT
  objectid,
  permit_number,
  CASE
    WHEN permit_number IS NULL THEN 'permit_number'
    WHEN project_address IS NULL THEN 'location'
    WHEN zoning_primary_zone IS NULL OR zoning_report_zone IS NULL THEN 'zoning'
    WHEN length(type_of_dwelling_unit) <= 100 AND length(type_of_dwelling_unit_per_code) <= 50
      THEN 'permit_type'
    ELSE 'dwelling_unit'
  END AS reason,
  new_units_permitted
FROM ({{staged_permits}})
WHERE NOT complete
