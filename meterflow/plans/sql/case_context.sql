SELECT case_id, reading_id, series_id, ts, abs(residual_d2) AS abs_residual_d2,
       avg(abs(residual_d2)) OVER (PARTITION BY case_id) AS window_mean, ts = center_ts AS is_anchor
FROM case_anchors JOIN {timed_readings} USING (series_id)
WHERE ts BETWEEN center_ts - INTERVAL 12 HOUR AND center_ts + INTERVAL 12 HOUR
