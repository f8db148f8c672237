-- The correlation of every ordered pair of the columns in `cells`.
SELECT row_name, column_name, count(x) AS pair_count, {{pearson_r}}
FROM (
  SELECT
    a.column_name AS row_name,
    b.column_name,
    if(b.value IS NULL, NULL, a.value) AS x,
    if(a.value IS NULL, NULL, b.value) AS y
  FROM cells AS a
  JOIN cells AS b USING (id)
)
GROUP BY ALL
