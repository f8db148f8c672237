-- The staged permits that become facts, with the labels that the star gives them.
SELECT
  * EXCLUDE (neighborhood),
  first_value(lower(s.neighborhood)) OVER (
    PARTITION BY lower(project_address) ORDER BY lower(s.neighborhood) NULLS FIRST
  ) AS neighborhood,
  first_value(lower(zoning_class)) OVER (
    PARTITION BY lower(zoning_primary_zone), lower(zoning_report_zone)
    ORDER BY lower(zoning_class) NULLS FIRST
  ) AS zoning_classification,
  lower(type_of_dwelling_unit) AS dwelling_unit_type
FROM ({{staged_permits}}) AS s
QUALIFY complete
