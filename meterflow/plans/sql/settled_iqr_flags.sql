WITH gaps AS (
    SELECT *, abs(consumption_gt - consumption_d2) AS abs_residual FROM {split_readings}
), fences AS (
    SELECT series_id, quantile_cont(abs_residual, [0.25, 0.75]) AS q
    FROM gaps WHERE split = 'train' GROUP BY series_id
)
SELECT reading_id, series_id, ts, abs_residual, q[2] + 2.5 * (q[2] - q[1]) AS threshold,
       if(abs_residual > threshold, 1, 0) AS anomaly_flag
FROM gaps LEFT JOIN fences USING (series_id) WHERE split = 'test'
