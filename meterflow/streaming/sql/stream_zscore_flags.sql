SELECT reading_id, series_id, ts, residual_d2,
       CASE WHEN count(residual_d2) OVER w = 96
                 AND min(residual_d2) OVER w < max(residual_d2) OVER w
            THEN (residual_d2 - avg(residual_d2) OVER w) / stddev_samp(residual_d2) OVER w END AS z,
       abs(z) > 3 AS anomaly_z
FROM {accepted_readings}
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS 95 PRECEDING)
