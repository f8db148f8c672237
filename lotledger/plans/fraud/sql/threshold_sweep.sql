WITH counts AS (
  SELECT DISTINCT
    v3 + 0 AS threshold,
    count(*) FILTER (class = 0) OVER above AS tn,
    count(*) FILTER (class = 0) OVER (ORDER BY v3) AS fp,
    count(*) FILTER (class = 1) OVER above AS fn,
    count(*) FILTER (class = 1) OVER (ORDER BY v3) AS tp
  FROM card_transactions
  WHERE isfinite(v3) AND class IN (0, 1)
  WINDOW above AS (ORDER BY v3 GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT *, {{fraud_scores}}
FROM counts
