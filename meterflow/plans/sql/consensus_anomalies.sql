WITH raw AS (
    SELECT reading_id, series_id, area_id, ts, residual_d2, threshold,
           CASE WHEN count(residual_d2) OVER w = 96
                     AND min(residual_d2) OVER w < max(residual_d2) OVER w
                THEN abs(residual_d2 - avg(residual_d2) OVER w)
                     / stddev_samp(residual_d2) OVER w > 3
           END AS anomaly_z,
           abs(residual_d2) > threshold AS anomaly_iqr
    FROM {split_readings} LEFT JOIN {iqr_fence} USING (series_id)
    WHERE split = 'test'
    WINDOW w AS (PARTITION BY series_id ORDER BY position ROWS 95 PRECEDING)
), cleaned AS (
    SELECT *,
           (anomaly_z AND (lag(anomaly_z) OVER w OR lead(anomaly_z) OVER w)) IS TRUE
               AS anomaly_z_clean,
           (anomaly_iqr AND (lag(anomaly_iqr) OVER w OR lead(anomaly_iqr) OVER w)) IS TRUE
               AS anomaly_iqr_clean
    FROM raw
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id)
)
SELECT *,
       anomaly_z_clean AND anomaly_iqr_clean AS anomaly_both,
       anomaly_z_clean AND NOT anomaly_iqr_clean AS only_z,
       anomaly_iqr_clean AND NOT anomaly_z_clean AS only_iqr,
       anomaly_z_clean OR anomaly_iqr_clean AS any_anom
FROM cleaned
