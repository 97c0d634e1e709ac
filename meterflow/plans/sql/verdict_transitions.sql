WITH pairs AS (
    SELECT readings.area_id,
           CASE WHEN plaus_d2_15m IS NULL THEN 'missing'
                WHEN plaus_d2_15m = -1 THEN 'implausible' ELSE 'plausible' END AS verdict_d2,
           CASE WHEN plaus_d3_15m IS NULL THEN 'missing'
                WHEN plaus_d3_15m = -1 THEN 'implausible' ELSE 'plausible' END AS verdict_d3,
           anomaly_z_clean, anomaly_iqr_clean, anomaly_both, anomaly_flag,
           abs(consumption_gt - consumption_d2) AS miss_d2,
           abs(consumption_gt - consumption_d3) AS miss_d3
    FROM {clean_consumption} AS readings
    JOIN plausibility USING (series_id, ts)
    JOIN {consensus_anomalies} USING (reading_id)
    JOIN {settled_iqr_flags} USING (reading_id)
)
SELECT area_id, verdict_d2, verdict_d3, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY area_id, verdict_d2) AS share_pct,
       count(*) FILTER (anomaly_z_clean) AS n_z, count(*) FILTER (anomaly_iqr_clean) AS n_iqr,
       count(*) FILTER (anomaly_both) AS n_both, count(*) FILTER (anomaly_flag = 1) AS n_settled_iqr,
       avg(miss_d2) AS mae_d2, avg(miss_d3) AS mae_d3
FROM pairs GROUP BY area_id, verdict_d2, verdict_d3
