-- Every cell of the transactions but the id. The value is null unless it is finite.
SELECT id, label AS class, column_name, if(isfinite(cell), cell, NULL) AS value
FROM (SELECT id, class AS label, COLUMNS(* EXCLUDE id)::DOUBLE FROM card_transactions)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, label))))
