-- One row per flagged test row and overlap set, saying whether it belongs.
SELECT reading_id, series_id, area_id, ts, abs(residual_d2) AS abs_residual_d2,
       unnest(['both', 'only_z', 'only_iqr', 'any']) AS set_name,
       unnest([anomaly_both, only_z, only_iqr, any_anom]) AS belongs
FROM {consensus_anomalies}
