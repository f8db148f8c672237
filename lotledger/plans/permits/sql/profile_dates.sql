WITH dates AS (
  SELECT
    unnest([
      'application_date', 'issued_date', 'final_date', 'expiration_date',
      'most_recent_inspection_date'
    ]) AS column_name,
    unnest([*COLUMNS('_date$')]) AS text,
    epoch(unnest([*COLUMNS('_at$')])) AS seconds
  FROM ({{typed_export}})
),
summary AS (
  SELECT
    column_name,
    count(*) - count(text) AS null_count,
    count(seconds) AS parsed_count,
    count(text) - count(seconds) AS bad_count,
    min(seconds) AS earliest,
    quantile_cont(seconds, 0.25) AS q1,
    quantile_cont(seconds, 0.5) AS median,
    quantile_cont(seconds, 0.75) AS q3,
    max(seconds) AS latest,
    sum(seconds::BIGINT) / count(seconds) AS mean
  FROM dates
  GROUP BY ALL
)
SELECT
  column_name,
  COLUMNS('_count$'),
  make_timestamp(floor(COLUMNS('^(earliest|q1|median|q3|latest|mean)$'))::BIGINT * 1000000)
FROM summary
