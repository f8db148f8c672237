SELECT
  lower(staged.neighborhood) AS own_neighborhood,
  facts.neighborhood AS reported_neighborhood,
  count(*) AS permit_count,
  sum(facts.new_units_permitted)::BIGINT AS new_units
FROM ({{labelled_facts}}) AS facts
JOIN ({{staged_permits}}) AS staged USING (permit_number)
WHERE lower(staged.neighborhood) IS DISTINCT FROM facts.neighborhood
GROUP BY ALL
