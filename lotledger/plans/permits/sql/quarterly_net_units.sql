WITH staged AS ({{staged_permits}}),
events (neighborhood, moment, issued, completed) AS (
  SELECT lower(neighborhood), issued_at, coalesce(net_units_permitted, 0), 0 FROM staged
  UNION ALL
  SELECT lower(neighborhood), final_at, 0, coalesce(net_units_permitted, 0) FROM staged
  WHERE final_at::DATE >= issued_at::DATE
)
SELECT
  neighborhood,
  date_trunc('quarter', moment)::DATE AS quarter_start,
  sum(issued)::BIGINT AS issued_units,
  sum(completed)::BIGINT AS completed_units,
  sum(issued_units - completed_units)
    OVER (PARTITION BY neighborhood ORDER BY quarter_start)::BIGINT
    AS outstanding_units
FROM events
GROUP BY neighborhood, quarter_start
