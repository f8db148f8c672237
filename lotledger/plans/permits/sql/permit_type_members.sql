-- The permit type dimension without its ids.
SELECT
  min(permit_stage) AS permit_stage, min(type_of_permit) AS type_of_permit, min(source) AS source
FROM ({{staged_permits}})
GROUP BY lower(permit_stage), lower(type_of_permit), lower(source)
