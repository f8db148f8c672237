WITH comparisons AS (
  SELECT
    objectid,
    unnest([
      'year_issued', 'quarter_issued', 'quarter_and_year_issued',
      'year_finaled', 'quarter_final', 'quarter_and_year_final'
    ]) AS column_name,
    unnest([
      year(issued_at)::VARCHAR, quarter(issued_at)::VARCHAR,
      year(issued_at) || '_' || quarter(issued_at),
      year(final_at)::VARCHAR, quarter(final_at)::VARCHAR,
      year(final_at) || '_' || quarter(final_at)
    ]) AS expected,
    unnest([
      year_issued = year(issued_at), quarter_issued = quarter(issued_at),
      quarter_and_year_issued = year(issued_at) || '_' || quarter(issued_at),
      year_finaled = year(final_at), quarter_final = quarter(final_at),
      quarter_and_year_final = year(final_at) || '_' || quarter(final_at)
    ]) AS agrees
  FROM ({{typed_export}})
)
SELECT objectid, column_name, expected
FROM comparisons
WHERE expected IS NOT NULL AND agrees IS NOT TRUE
