-- One row per flagged test row and detector, with its raw and its cleaned flag.
SELECT reading_id, series_id, ts, abs(residual_d2) AS abs_residual_d2,
       unnest(['z', 'iqr']) AS detector,
       unnest([anomaly_z, anomaly_iqr]) AS raw,
       unnest([anomaly_z_clean, anomaly_iqr_clean]) AS clean
FROM {consensus_anomalies}
