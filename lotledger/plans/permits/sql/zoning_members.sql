-- The zoning dimension without its ids.
WITH members AS (
  SELECT
    min(zoning_primary_zone) AS zoning_primary_zone,
    min(zoning_category) AS zoning_category,
    min(zoning_class) AS zoning_classification,
    min(zoning_all_zones) AS zoning_all_zones,
    min(zoning_report_zone) AS zoning_reported_zone
  FROM ({{staged_permits}})
  GROUP BY
    lower(zoning_primary_zone), lower(zoning_category), lower(zoning_class),
    lower(zoning_all_zones), lower(zoning_report_zone)
)
SELECT
  *,
  count(zoning_primary_zone || zoning_reported_zone) OVER (
    PARTITION BY lower(zoning_primary_zone), lower(zoning_reported_zone)
  ) > 1 AS has_conflict
FROM members
