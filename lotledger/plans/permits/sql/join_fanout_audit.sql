SELECT
  place.project_address,
  count(*) AS permit_count,
  count(DISTINCT place) AS location_rows,
  permit_count * location_rows AS joined_rows,
  count(DISTINCT [place.neighborhood]) AS neighborhood_count
FROM (SELECT {{location_identity}} AS place FROM ({{staged_permits}}))
WHERE place.project_address IS NOT NULL
GROUP BY 1
HAVING location_rows > 1
