SELECT
  permit_number,
  application_at::DATE AS application_date,
  issued_at::DATE AS issued_date,
  final_at::DATE AS final_date,
  quarter_issued AS issued_quarter,
  if(quarter_final = floor(quarter_final), try_cast(quarter_final AS INTEGER), NULL)
    AS final_quarter
FROM ({{staged_permits}})
