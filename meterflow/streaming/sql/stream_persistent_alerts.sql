WITH islands AS (
    SELECT reading_id, series_id, ts, abs(residual_d2) AS abs_residual_d2,
           count(*) FILTER ((abs(residual_d2) > 0.027173) IS NOT TRUE)
               OVER (PARTITION BY series_id ORDER BY ts) AS island
    FROM {accepted_readings}
)
SELECT * EXCLUDE (island), min(ts) OVER run AS run_start_ts, row_number() OVER run AS run_position,
       nth_value(reading_id, 2) OVER run AS confirmed_by
FROM islands WHERE abs_residual_d2 > 0.027173
WINDOW run AS (PARTITION BY series_id, island ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY confirmed_by IS NOT NULL
