WITH sides AS (
    SELECT series_id, position, area_id, ts,
           CASE WHEN row_number() OVER (ORDER BY ts, series_id, position)
                     <= count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split,
           consumption_d2, consumption_d3, delta_d3_d2, feedin_d2, feedin_d3,
           measured_d2, measured_d3, pv_d2, pv_d3, temp_d2, temp_d3, rad_d2, rad_d3,
           hour, dayofweek, month, consumption_gt, plaus_d2_15m
    FROM {prepared_dataset}
    WHERE consumption_gt IS NOT NULL
)
SELECT * FROM sides WHERE COLUMNS(* EXCLUDE (plaus_d2_15m)) IS NOT NULL
