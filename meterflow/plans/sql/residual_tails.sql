SELECT area_id, count(*) AS n_values, avg(signed_error) AS bias,
       stddev_samp(abs(signed_error)) AS abs_std,
       quantile_cont(abs(signed_error), 0.95) AS abs_p95,
       quantile_cont(abs(signed_error), 0.99) AS abs_p99
FROM {split_readings} WHERE split = 'test' AND signed_error IS NOT NULL GROUP BY area_id
