WITH parents AS (
  SELECT
    unnest([
      ['permit_dates', permit_number::VARCHAR],
      ['location_dim', lower(project_address)],
      ['zoning_dim', lower(zoning_primary_zone), lower(zoning_report_zone)],
      [
        'dwelling_unit_dim',
        lower(left(type_of_dwelling_unit, 100)),
        lower(left(type_of_dwelling_unit_per_code, 50))
      ],
      ['permit_type_dim', lower(permit_stage), lower(type_of_permit)]
    ]) AS key
  FROM ({{staged_permits}})
),
children AS (
  SELECT
    update_id,
    permit_number,
    unnest([
      ['permit_dates', permit_number::VARCHAR],
      ['location_dim', lower(project_address)],
      ['zoning_dim', lower(zoning_primary_zone), lower(zoning_report_zone)],
      ['dwelling_unit_dim', lower(type_of_dwelling_unit), lower(type_of_dwelling_unit_per_code)],
      ['permit_type_dim', lower(permit_stage), lower(type_of_permit)]
    ]) AS key
  FROM ({{typed_updates}})
)
SELECT update_id, key[1] AS parent_table, permit_number
FROM children
ANTI JOIN parents USING (key)
WHERE list_count(key) = len(key)
