SELECT column_name AS feature, count(x) AS pair_count, {{pearson_r}}
FROM (
  SELECT column_name, if(class IS NULL, NULL, value) AS x, if(value IS NULL, NULL, class) AS y
  FROM ({{feed_cells}})
)
GROUP BY ALL
