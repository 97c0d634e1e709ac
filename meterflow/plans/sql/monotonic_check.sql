WITH arrivals AS (
    SELECT series_id, ts,
           lag(ts IGNORE NULLS) OVER w AS previous,
           max(ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM consumption
    WINDOW w AS (PARTITION BY series_id ORDER BY reading_id)
)
SELECT series_id, count(*) AS n_rows, count(*) - count(ts) AS n_missing_ts,
       count(*) FILTER (ts < previous) AS n_decreases, count(*) FILTER (ts < latest) AS n_late,
       greatest(max((epoch_us(latest) - epoch_us(ts)) // 1000000), 0) AS max_late_seconds,
       n_decreases = 0 AND n_missing_ts = 0 AS is_monotonic
FROM arrivals GROUP BY series_id
