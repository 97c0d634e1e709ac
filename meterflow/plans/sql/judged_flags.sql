-- Every pair of a flagged test row and a D+2 verdict on its time.
SELECT flags.*, plaus_d2_15m AS verdict
FROM {consensus_anomalies} AS flags
JOIN plausibility USING (series_id, ts)
WHERE plaus_d2_15m IS NOT NULL
