-- Every feature of each new payment, once. The value is null unless it is finite.
SELECT id, class, column_name, if(isfinite(cell), cell, NULL) AS value
FROM (SELECT DISTINCT * FROM card_feed)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, event_time, class))))
