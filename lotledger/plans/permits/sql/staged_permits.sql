-- Each permit's last export row among those issued from 2012 on.
FROM ({{typed_export}})
WHERE year(issued_at) >= 2012
QUALIFY objectid = max(objectid) OVER (PARTITION BY permit_number)
