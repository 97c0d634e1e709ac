SELECT reading_id, series_id, ts,
       lag(consumption_d2, 1) OVER w AS consumption_d2_lag1,
       lag(consumption_d2, 2) OVER w AS consumption_d2_lag2,
       lag(consumption_d2, 4) OVER w AS consumption_d2_lag4,
       lag(consumption_d2, 24) OVER w AS consumption_d2_lag24,
       avg(consumption_d2) OVER (w ROWS 3 PRECEDING) AS consumption_d2_roll4,
       avg(consumption_d2) OVER (w ROWS 23 PRECEDING) AS consumption_d2_roll24,
       lag(consumption_d3, 1) OVER w AS consumption_d3_lag1,
       lag(consumption_d3, 2) OVER w AS consumption_d3_lag2,
       lag(consumption_d3, 4) OVER w AS consumption_d3_lag4,
       lag(consumption_d3, 24) OVER w AS consumption_d3_lag24,
       avg(consumption_d3) OVER (w ROWS 3 PRECEDING) AS consumption_d3_roll4,
       avg(consumption_d3) OVER (w ROWS 23 PRECEDING) AS consumption_d3_roll24
FROM {timed_readings}
WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id)
