WITH stats AS (
    SELECT reading_id, series_id, ts, residual_d2,
           CASE WHEN count(residual_d2) OVER w = 96 THEN avg(residual_d2) OVER w END AS res_mean,
           CASE WHEN count(residual_d2) OVER w < 96 THEN NULL
                WHEN min(residual_d2) OVER w = max(residual_d2) OVER w THEN 0
                ELSE stddev_samp(residual_d2) OVER w END AS res_std
    FROM {timed_readings}
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id ROWS 95 PRECEDING)
)
SELECT *, (residual_d2 - res_mean) / nullif(res_std, 0) AS z, abs(z) > 3 AS anomaly_z FROM stats
