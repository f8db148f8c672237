WITH verdicts AS (
  SELECT class AS true_label, if(v2 > 1 AND NOT isnan(v2) AND v3 < -1, 1, 0) AS predicted_label, id
  FROM card_transactions
),
labels AS (SELECT list_distinct(list(true_label) || list(predicted_label)) AS labels FROM verdicts),
grid AS (
  SELECT true_label, unnest(labels) AS predicted_label
  FROM (SELECT unnest(labels) AS true_label, labels FROM labels)
)
SELECT true_label, predicted_label, count(id) AS row_count
FROM grid
LEFT JOIN verdicts USING (true_label, predicted_label)
GROUP BY ALL
