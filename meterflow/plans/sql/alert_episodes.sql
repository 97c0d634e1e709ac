WITH islands AS (
    SELECT *, count(*) FILTER (NOT any_anom)
                  OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS island
    FROM {consensus_anomalies}
), verdicts AS (
    SELECT series_id, ts, bool_or(plaus_d2_15m = -1) AS failed FROM plausibility GROUP BY ALL
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, series_id,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       count(*) FILTER (anomaly_both) AS n_both,
       max(abs(residual_d2)) AS peak_residual, sum(residual_d2) AS total_residual,
       count(failed) AS n_labelled, count(*) FILTER (failed) AS n_implausible,
       n_labelled > 0 AND n_implausible = 0 AS missed_by_rules
FROM islands LEFT JOIN verdicts USING (series_id, ts)
WHERE any_anom GROUP BY series_id, island
