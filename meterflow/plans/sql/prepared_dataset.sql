SELECT c.series_id,
       row_number() OVER (PARTITION BY c.series_id
                          ORDER BY c.ts, reading_id, check_id, input_id) - 1 AS position,
       c.area_id, reading_id, check_id, input_id, c.ts,
       consumption_gt, consumption_d2, consumption_d3, plaus_d2_15m, plaus_d3_15m,
       if(isfinite(feedin_d2), feedin_d2, NULL) AS feedin_d2,
       if(isfinite(feedin_d3), feedin_d3, NULL) AS feedin_d3,
       if(isfinite(measured_d2), measured_d2, NULL) AS measured_d2,
       if(isfinite(measured_d3), measured_d3, NULL) AS measured_d3,
       pv_d2, pv_d3, temp_d2, temp_d3, rad_d2, rad_d3,
       consumption_d3 - consumption_d2 AS delta_d3_d2,
       hour(c.ts)::INT AS hour, (isodow(c.ts) - 1)::INT AS dayofweek, month(c.ts)::INT AS month
FROM {clean_consumption} AS c
LEFT JOIN plausibility AS p ON p.series_id = c.series_id AND p.ts = c.ts
LEFT JOIN meter_inputs AS m ON m.series_id = c.series_id AND m.ts = c.ts
LEFT JOIN {solar_grid} AS s ON s.area_id = c.area_id AND s.ts = c.ts
LEFT JOIN {resample_ffill} AS w ON w.area_id = c.area_id AND w.ts = c.ts
WHERE year(c.ts) = 2025
