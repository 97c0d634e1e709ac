SELECT reading_id, series_id, ts, abs(consumption_d2 - consumption_d3) AS abs_residual_d2,
       threshold, abs_residual_d2 > threshold AS anomaly_iqr
FROM {clean_consumption} LEFT JOIN {iqr_fence} USING (series_id)
WHERE consumption_gt IS NULL
