WITH permits_raw AS MATERIALIZED ({{merged_export}}),
passing AS MATERIALIZED ({{passing_records}}),
reports AS (
  FROM (
    WITH permits_raw AS (FROM passing)
    SELECT 'top_neighborhoods' AS report, * FROM ({{top_neighborhoods}})
    UNION ALL BY NAME
    SELECT 'commercial_development' AS report, * FROM ({{commercial_development}})
    UNION ALL BY NAME
    SELECT 'units_by_zoning_dwelling' AS report, * FROM ({{units_by_zoning_dwelling}})
    UNION ALL BY NAME
    SELECT 'demolitions_by_zoning' AS report, * FROM ({{demolitions_by_zoning}})
  )
  UNION ALL BY NAME
  SELECT 'monthly_permit_counts' AS report, * FROM ({{monthly_permit_counts}})
)
SELECT
  report, neighborhood, zoning_classification, dwelling_unit_type, year_month,
  coalesce(total_new_units, total_units) AS new_units,
  total_demolitions AS demolished_units,
  coalesce(total_permits, permit_count) AS permits,
  rank_by_type
FROM reports
