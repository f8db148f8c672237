-- Every row of the export, typed.
WITH records AS (FROM permits_raw)
{{typed_records}}
