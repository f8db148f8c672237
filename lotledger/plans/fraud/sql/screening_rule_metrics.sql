WITH verdicts AS (
  SELECT
    column_name AS feature,
    class,
    unnest(['high', 'low']) AS direction,
    unnest([value > 2, value < -2]) AS flagged
  FROM ({{transaction_cells}})
  WHERE column_name LIKE 'v%'
)
SELECT feature, direction, {{outcome_counts}}, {{fraud_scores}}
FROM verdicts
GROUP BY feature, direction
