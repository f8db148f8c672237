-- The location dimension after taking in the updates, without its ids.
WITH offers AS (
  SELECT false AS is_new, {{location_identity}} AS place FROM ({{staged_permits}})
  UNION ALL
  SELECT true, {{location_identity}} FROM ({{typed_updates}}) WHERE year(issued_at) >= 2012
)
SELECT
  bool_and(is_new) AS is_new,
  place.project_address, place.neighborhood, place.longitude, place.latitude
FROM offers
GROUP BY place
