WITH fences AS (
    SELECT area_id, quantile_cont(abs(residual_d2), [0.25, 0.75]) AS q
    FROM {split_readings} WHERE split = 'train' GROUP BY area_id
)
SELECT reading_id, series_id, area_id, ts, abs(residual_d2) AS abs_residual_d2,
       q[2] + 1.5 * (q[2] - q[1]) AS threshold, abs_residual_d2 > threshold AS anomaly_iqr
FROM {split_readings} LEFT JOIN fences USING (area_id) WHERE split = 'test'
