WITH before AS ({{compared_values}}),
after AS (WITH permits_raw AS MATERIALIZED ({{merged_export}}) FROM ({{compared_values}})),
differing AS (
  SELECT
    permit_number, name,
    CASE
      WHEN before.name IS NULL THEN 'added' WHEN after.name IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    coalesce(try_cast(after.value AS BIGINT), 0)
      - coalesce(try_cast(before.value AS BIGINT), 0) AS delta
  FROM before FULL JOIN after USING (permit_number, name)
  WHERE before.value IS DISTINCT FROM after.value
)
SELECT
  permit_number, change,
  string_agg(name, ',' ORDER BY name) FILTER (change = 'changed') AS changed_columns,
  sum(if(name = 'new_units_permitted', delta, 0))::BIGINT AS new_units_delta,
  sum(if(name = 'demolished_units_permitted', delta, 0))::BIGINT AS demolished_units_delta,
  sum(if(name = 'net_units_permitted', delta, 0))::BIGINT AS net_units_delta
FROM differing
GROUP BY ALL
