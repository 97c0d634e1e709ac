WITH steps AS (
    SELECT *, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS previous
    FROM (
        SELECT DISTINCT series_id, ts FROM consumption
        WHERE ts = time_bucket(INTERVAL 15 MINUTE, ts)
    )
)
SELECT series_id, previous + INTERVAL 15 MINUTE AS gap_start, ts - INTERVAL 15 MINUTE AS gap_end,
       date_diff('minute', previous, ts) // 15 - 1 AS n_missing
FROM steps WHERE ts > previous + INTERVAL 15 MINUTE
