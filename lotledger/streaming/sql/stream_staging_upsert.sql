SELECT
  permit_number, update_id, changed_at, permit_stage, project_address,
  issued_at AS permit_issued_date, new_units_permitted, unit_mismatch
FROM ({{standing_updates}})
