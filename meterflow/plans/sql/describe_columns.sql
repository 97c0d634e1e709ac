SELECT area_id, column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99,
       max(v) AS max_value
FROM {consumption_values} GROUP BY ALL
