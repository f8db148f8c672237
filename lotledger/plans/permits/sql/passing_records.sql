-- The export rows of the staged permits that no check holds back.
WITH sound AS (
  SELECT
    objectid,
    lower(zoning_primary_zone) AS primary_zone,
    lower(zoning_report_zone) AS report_zone,
    [lower(zoning_category), lower(zoning_class), lower(zoning_all_zones)] AS rest
  FROM ({{staged_permits}})
  WHERE permit_number IS NOT NULL
    AND objectid NOT IN (SELECT objectid FROM ({{strict_load_violations}}))
    AND council_district IS NOT DISTINCT FROM try_cast(council_district AS INTEGER)
),
zonings AS (SELECT primary_zone, report_zone, rest, list(objectid) AS ids FROM sound GROUP BY ALL),
unrivalled AS (
  SELECT unnest(ids) AS objectid
  FROM zonings AS own
  WHERE 2 > (
    SELECT count(*)
    FROM zonings AS other
    WHERE other.primary_zone = own.primary_zone AND other.report_zone = own.report_zone
      AND len(other.ids) >= len(own.ids)
  )
)
FROM permits_raw SEMI JOIN unrivalled USING (objectid)
