WITH first_days AS (
    SELECT * FROM {split_readings} WHERE split = 'test'
    QUALIFY ts <= min(ts) OVER (PARTITION BY series_id) + INTERVAL 48 HOUR
)
SELECT reading_id, series_id, ts, signed_error, abs(signed_error) AS abs_error,
       avg(abs(signed_error)) OVER (PARTITION BY series_id) AS window_mae
FROM first_days
