SELECT
  feature,
  count(scaled) AS value_count,
  avg(scaled) AS mean_shift,
  stddev_pop(scaled) AS spread_ratio
FROM (FROM ({{standard_scale}}) WHERE dataset = 'feed')
UNPIVOT INCLUDE NULLS (scaled FOR feature IN (COLUMNS(* EXCLUDE (dataset, id, class))))
GROUP BY ALL
