SELECT
  zoning_classification,
  sum(demolished_units_permitted)::BIGINT AS total_demolitions,
  sum(new_units_permitted)::BIGINT AS total_new_units
FROM ({{labelled_facts}})
GROUP BY ALL
HAVING total_demolitions > 0
