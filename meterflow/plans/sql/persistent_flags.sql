WITH islands AS (
    SELECT reading_id, series_id, ts, abs(residual_d2) > 0.027173 AS raw_flag,
           count(*) FILTER (raw_flag IS NOT TRUE)
               OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS island
    FROM {timed_readings}
)
SELECT * EXCLUDE (island),
       if(raw_flag, count(*) FILTER (raw_flag) OVER (PARTITION BY series_id, island), 0)
           AS run_length,
       run_length >= 2 AS clean_flag
FROM islands
