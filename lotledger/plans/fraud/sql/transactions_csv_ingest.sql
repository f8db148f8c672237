WITH judged AS (
  SELECT
    *,
    CASE
      WHEN field_count <> 31 THEN 'field_count'
      WHEN bool_and(
        CASE position
          WHEN 1 THEN kind = 'integer'
          WHEN 31 THEN kind = 'integer' AND try_cast(field AS BIGINT) IN (0, 1)
          ELSE kind <> 'text'
        END
      ) OVER (PARTITION BY file_id, line_no) THEN 'ok'
      ELSE 'bad_value'
    END AS status
  FROM ({{csv_fields}})
  WHERE line_no > 1
),
named AS (
  SELECT
    file_id, line_no, status,
    ['id', {{feature_names}}, 'class'][position] AS column_name,
    if(status = 'ok', nullif(field, ''), NULL) AS field
  FROM judged
)
SELECT
  file_id, line_no, status,
  id::BIGINT AS id,
  COLUMNS('^(v[0-9]+|amount)$')::DOUBLE,
  class::INTEGER AS class
FROM named
PIVOT (any_value(field) FOR column_name IN ('id', {{feature_names}}, 'class'))
