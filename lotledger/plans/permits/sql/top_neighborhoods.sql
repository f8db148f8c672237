WITH totals AS (
  SELECT neighborhood, dwelling_unit_type, sum(new_units_permitted)::BIGINT AS total_new_units
  FROM ({{labelled_facts}})
  GROUP BY ALL
),
ranked AS (
  SELECT
    *,
    (
      SELECT 1 + count(*)
      FROM totals AS other
      WHERE other.dwelling_unit_type = own.dwelling_unit_type
        AND coalesce(other.total_new_units > own.total_new_units, other.total_new_units IS NOT NULL)
    )::INTEGER AS rank_by_type
  FROM totals AS own
)
FROM ranked
WHERE rank_by_type <= 3
