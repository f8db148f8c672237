-- The fact table with one label from each dimension in place of the surrogate keys.
SELECT
  permit_number, new_units_permitted, demolished_units_permitted, net_units_permitted,
  neighborhood, zoning_classification, dwelling_unit_type, lower(permit_stage) AS permit_stage
FROM ({{labelled_facts}})
