-- One row per fact of the permits that pass all checks, and per value that two loads are compared by.
WITH passing AS MATERIALIZED ({{passing_records}}),
facts AS (
  WITH permits_raw AS (FROM passing)
  SELECT
    permit_number, issued_at::DATE AS issued_date, project_address, neighborhood,
    zoning_classification, dwelling_unit_type, permit_stage, type_of_permit, zoning_primary_zone,
    zoning_report_zone AS zoning_reported_zone,
    type_of_dwelling_unit_per_code AS dwelling_unit_type_code,
    new_units_permitted, demolished_units_permitted, net_units_permitted
  FROM ({{labelled_facts}})
)
FROM (SELECT permit_number, lower(COLUMNS(* EXCLUDE (permit_number))::VARCHAR) FROM facts)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (permit_number))))
