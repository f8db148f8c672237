-- Each permit's last update among those issued from 2012 on.
FROM ({{typed_updates}})
WHERE year(issued_at) >= 2012
QUALIFY update_id = max(update_id) OVER (PARTITION BY permit_number)
