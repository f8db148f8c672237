WITH spelled AS (
  SELECT id, class, coalesce(COLUMNS(* EXCLUDE (id, class)) + 0, 'nan')::VARCHAR
  FROM card_transactions
)
SELECT
  min(id) AS first_id,
  max(id) AS last_id,
  count(*) AS payment_count,
  count(*) FILTER (class = 1) AS fraud_count,
  count(DISTINCT class) > 1 AS labels_conflict
FROM (SELECT id, class, [*COLUMNS(* EXCLUDE (id, class))] AS features FROM spelled)
GROUP BY features
HAVING payment_count > 1
