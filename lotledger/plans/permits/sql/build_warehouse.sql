WITH staged AS ({{staged_permits}}),
zoning AS ({{zoning_members}}),
sizes (table_name, row_count) AS (
  SELECT 'location_dim', count(*) FROM ({{location_members}})
  UNION ALL SELECT 'zoning_dim', count(*) FROM zoning
  UNION ALL SELECT 'permit_type_dim', count(*) FROM ({{permit_type_members}})
  UNION ALL SELECT 'dwelling_unit_dim', count(*) FROM ({{dwelling_unit_members}})
  UNION ALL SELECT 'permit_dates', count(*) FROM staged
  UNION ALL SELECT 'fact_permits', count(*) FROM staged WHERE complete
)
SELECT
  *,
  NOT EXISTS (FROM staged WHERE permit_number IS NULL)
  AND NOT EXISTS (FROM zoning WHERE has_conflict)
  AND NOT EXISTS (
    FROM staged WHERE council_district IS DISTINCT FROM try_cast(council_district AS INTEGER)
  )
  AND NOT EXISTS (FROM staged JOIN ({{strict_load_violations}}) USING (objectid)) AS published
FROM sizes
