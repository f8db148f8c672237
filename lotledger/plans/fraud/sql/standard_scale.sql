WITH cells AS (
  SELECT 'train' AS dataset, * FROM ({{transaction_cells}})
  UNION ALL
  SELECT 'feed', * FROM ({{feed_cells}})
),
scales AS (
  SELECT
    column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS divisor
  FROM cells
  WHERE dataset = 'train'
  GROUP BY ALL
),
scaled AS (
  SELECT dataset, id, class, column_name, (value - mean) / divisor AS value
  FROM cells
  JOIN scales USING (column_name)
)
SELECT * EXCLUDE class, class
FROM scaled
PIVOT (any_value(value) FOR column_name IN ({{feature_names}}))
