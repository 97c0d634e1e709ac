-- Each series' settled readings of 2025, split 80/20 in time order.
SELECT *, CASE WHEN position < split_index THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *,
           consumption_gt - consumption_d3 AS signed_error,
           row_number() OVER (PARTITION BY series_id ORDER BY ts, reading_id) - 1 AS position,
           count(*) OVER (PARTITION BY series_id) * 4 // 5 AS split_index
    FROM {timed_readings}
    WHERE year(ts) = 2025 AND consumption_gt IS NOT NULL
)
