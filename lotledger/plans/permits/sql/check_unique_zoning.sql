SELECT
  lower(zoning_primary_zone) AS zoning_primary_zone,
  lower(zoning_report_zone) AS zoning_report_zone,
  count(DISTINCT (lower(zoning_category), lower(zoning_class), lower(zoning_all_zones)))
    AS variant_count,
  count(*) AS row_count,
  min(objectid) AS first_objectid
FROM permits_raw
WHERE zoning_primary_zone IS NOT NULL AND zoning_report_zone IS NOT NULL
GROUP BY 1, 2
HAVING variant_count > 1
