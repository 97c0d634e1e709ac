WITH stats AS (
    SELECT reading_id, series_id, ts, residual_d2,
           CASE WHEN count(residual_d2) OVER w = 96 THEN avg(residual_d2) OVER w END
               AS res_mean_past,
           CASE WHEN count(residual_d2) OVER w < 96 THEN NULL
                WHEN min(residual_d2) OVER w = max(residual_d2) OVER w THEN 0
                ELSE stddev_samp(residual_d2) OVER w END AS res_std_past
    FROM {timed_readings}
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id
                 ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
)
SELECT *, count(res_mean_past) OVER (PARTITION BY series_id) AS n_with_stats FROM stats
