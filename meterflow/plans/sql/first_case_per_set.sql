WITH firsts AS (
    SELECT series_id, set_name, reading_id, ts, abs_residual_d2
    FROM {set_members} WHERE belongs AND set_name <> 'any'
    QUALIFY row_number() OVER (PARTITION BY series_id, set_name ORDER BY ts, reading_id) = 1
)
SELECT firsts.*, count(*) AS window_rows, avg(abs(nearby.residual_d2)) AS window_mean
FROM firsts
JOIN {consensus_anomalies} AS nearby ON nearby.series_id = firsts.series_id
    AND nearby.ts BETWEEN firsts.ts - INTERVAL 12 HOUR AND firsts.ts + INTERVAL 12 HOUR
GROUP BY ALL
