-- Every update once, typed.
WITH records AS (SELECT DISTINCT * FROM permit_updates)
{{typed_records}}
