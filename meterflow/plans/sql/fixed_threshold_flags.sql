SELECT reading_id, series_id, ts, abs(consumption_gt - consumption_d2) AS abs_residual,
       if(abs_residual > 0.027173, 1, 0) AS anomaly_flag
FROM {clean_consumption}
