SELECT
  zoning_classification, dwelling_unit_type, sum(new_units_permitted)::BIGINT AS total_new_units
FROM ({{labelled_facts}})
GROUP BY ALL
