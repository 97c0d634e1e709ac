SELECT reading_id, check_id, series_id, ts, anomaly_flag, plaus_d2_15m,
       CASE WHEN plaus_d2_15m = -1 THEN if(anomaly_flag = 1, 'tp', 'fn')
            ELSE if(anomaly_flag = 1, 'fp', 'tn') END AS outcome
FROM {fixed_threshold_flags} JOIN plausibility USING (series_id, ts)
WHERE plaus_d2_15m IS NOT NULL
