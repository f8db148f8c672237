SELECT
  export.objectid,
  export.permit_number,
  CASE
    WHEN export.issued_date IS NULL THEN 'no_date'
    WHEN export.issued_at IS NULL THEN 'bad_date'
    WHEN year(export.issued_at) < 2012 THEN 'before_2012'
    WHEN export.objectid = staged.objectid THEN 'kept'
    ELSE 'superseded'
  END AS fate,
  staged.objectid AS kept_objectid
FROM ({{typed_export}}) AS export
LEFT JOIN ({{staged_permits}}) AS staged
  ON export.permit_number IS NOT DISTINCT FROM staged.permit_number
