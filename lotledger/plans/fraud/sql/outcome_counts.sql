-- The aggregates tn, fp, fn and tp of the columns class and flagged.
count(*) FILTER (class = 0 AND NOT flagged) AS tn,
count(*) FILTER (class = 0 AND flagged) AS fp,
count(*) FILTER (class = 1 AND NOT flagged) AS fn,
count(*) FILTER (class = 1 AND flagged) AS tp
