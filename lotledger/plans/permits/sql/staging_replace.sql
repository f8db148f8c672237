SELECT
  permit_number, permit_stage, project_address, neighborhood, permit_issued_date,
  permit_final_date, net_units_permitted, latitude
FROM ({{clean_permits}})
