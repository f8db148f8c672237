SELECT neighborhood, sum(new_units_permitted)::BIGINT AS total_units, count(*) AS total_permits
FROM ({{labelled_facts}})
WHERE zoning_classification = 'c' AND year(issued_at) IN (2023, 2024, 2025)
GROUP BY ALL
