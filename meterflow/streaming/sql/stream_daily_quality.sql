SELECT area_id, ts::DATE AS reading_date, count(*) AS n_rows,
       count(*) - count(consumption_gt) AS n_unsettled,
       count(*) - count(consumption_d2) AS n_missing_d2,
       count(*) FILTER (consumption_d2 = 0) AS n_zero_d2,
       count(*) FILTER (consumption_d3 = 0) AS n_zero_d3,
       count(*) FILTER (abs(residual_d2) > 0.027173) AS n_large_delta,
       avg(abs(residual_d2)) AS mean_abs_delta, max(abs(residual_d2)) AS max_abs_delta
FROM {timed_readings} GROUP BY ALL
