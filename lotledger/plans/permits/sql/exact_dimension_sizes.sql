-- The distinct counts that the sketches estimate.
SELECT
  coalesce(year(issued_at)::VARCHAR, 'all') AS period,
  count(*) AS row_count,
  count(DISTINCT permit_number) AS permits,
  count(DISTINCT lower(project_address)) AS addresses,
  count(DISTINCT (lower(zoning_primary_zone), lower(zoning_report_zone)))
    FILTER (zoning_primary_zone IS NOT NULL AND zoning_report_zone IS NOT NULL) AS zone_pairs
FROM ({{typed_export}})
WHERE year(issued_at) >= 2012
GROUP BY ROLLUP (year(issued_at))
