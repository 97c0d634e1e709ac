SELECT series_id, count(*) AS n_values,
       quantile_cont(abs(residual_d2), 0.25) AS q1, quantile_cont(abs(residual_d2), 0.75) AS q3,
       q3 - q1 AS iqr, q3 + 1.5 * iqr AS threshold
FROM {split_readings} WHERE split = 'train' AND residual_d2 IS NOT NULL GROUP BY series_id
