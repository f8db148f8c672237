SELECT
  permit_number,
  CASE
    WHEN update_id IS NULL THEN 'kept'
    WHEN count(*) OVER (PARTITION BY permit_number) = 2 THEN 'updated'
    ELSE 'inserted'
  END AS action,
  update_id, permit_stage, project_address, issued_at AS permit_issued_date, new_units_permitted,
  unit_mismatch
FROM (FROM ({{staged_permits}}) UNION ALL BY NAME FROM ({{standing_updates}}))
QUALIFY row_number() OVER (PARTITION BY permit_number ORDER BY update_id NULLS LAST) = 1
