SELECT
  event_time::DATE AS event_day,
  count(*) AS payment_count,
  count(*) FILTER (class IS NULL OR class NOT IN (0, 1)) AS unconfirmed_count,
  {{outcome_counts}},
  {{fraud_scores}}
FROM (SELECT DISTINCT *, coalesce(v3 < -2, false) AS flagged FROM card_feed)
GROUP BY event_day
