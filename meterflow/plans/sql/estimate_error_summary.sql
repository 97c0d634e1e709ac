WITH misses AS (
    SELECT consumption_gt, abs(consumption_gt - consumption_d2) AS d2, abs(signed_error) AS d3
    FROM {split_readings} WHERE split = 'test' AND residual_d2 IS NOT NULL
), scores AS (
    SELECT estimate_name, count(*) AS n_rows, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
           CASE WHEN count(DISTINCT consumption_gt) > 1
                THEN 1 - avg(e * e) / var_pop(consumption_gt) END AS r2,
           min(e) AS min_error, max(e) AS max_error, stddev_pop(e) AS std_error,
           quantile_cont(e, 0.95) AS p95_error
    FROM misses UNPIVOT (e FOR estimate_name IN (d2, d3)) GROUP BY estimate_name
)
SELECT *,
       mae / (SELECT nullif(mae, 0) FROM scores WHERE estimate_name = 'd3') AS mae_ratio,
       std_error / (SELECT nullif(std_error, 0) FROM scores WHERE estimate_name = 'd3') AS std_ratio
FROM scores
