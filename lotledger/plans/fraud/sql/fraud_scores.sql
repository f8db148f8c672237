-- Precision, recall and F1 from the columns fp, fn and tp.
coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision,
coalesce(tp / nullif(tp + fn, 0), 0) AS fraud_recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS fraud_f1
