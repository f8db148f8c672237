WITH cells AS ({{transaction_cells}})
{{cell_correlations}}
