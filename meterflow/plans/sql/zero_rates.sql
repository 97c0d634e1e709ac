SELECT series_id, column_name, count(*) AS n_rows, count(*) FILTER (v = 0) AS n_zero,
       100 * n_zero / n_rows AS zero_pct
FROM {consumption_values} GROUP BY series_id, column_name
