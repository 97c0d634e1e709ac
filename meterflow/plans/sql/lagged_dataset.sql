WITH settled AS (
    SELECT * FROM {prepared_dataset} WHERE consumption_gt IS NOT NULL
), cutoff AS (
    SELECT ts FROM settled QUALIFY row_number() OVER (ORDER BY ts) - 1 = count(*) OVER () * 4 // 5
), lagged AS (
    SELECT series_id, position, area_id, ts,
           CASE WHEN ts < (SELECT ts FROM cutoff) THEN 'train' ELSE 'test' END AS split,
           consumption_d2, consumption_d3, delta_d3_d2, feedin_d2, feedin_d3,
           measured_d2, measured_d3, pv_d2, pv_d3, temp_d2, temp_d3, rad_d2, rad_d3,
           hour, dayofweek, month,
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
           avg(consumption_d3) OVER (w ROWS 23 PRECEDING) AS consumption_d3_roll24,
           consumption_gt, plaus_d2_15m
    FROM settled
    WINDOW w AS (PARTITION BY series_id ORDER BY position)
)
SELECT * FROM lagged
WHERE COLUMNS('^(consumption_d2|delta_|measured_d2|temp_|rad_|pv_|feedin_)') IS NOT NULL
