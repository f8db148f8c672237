SELECT
  permit_number, nullif(project_address, '') AS project_address, permit_issued_date,
  new_units_permitted, longitude, geoid10, unit_mismatch
FROM ({{clean_permits}})
