SELECT
  row_number() OVER (ORDER BY issued_at::DATE DESC, permit_number) AS position,
  permit_number,
  issued_at::DATE AS issued_date,
  lower(project_address) AS project_address,
  neighborhood, zoning_classification, dwelling_unit_type,
  lower(permit_stage) AS permit_stage,
  lower(type_of_permit) AS type_of_permit,
  new_units_permitted, demolished_units_permitted, net_units_permitted
FROM ({{labelled_facts}})
