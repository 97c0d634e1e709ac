SELECT series_id, ts, count(*) AS n_rows,
       avg(if(isfinite(feedin_d2), feedin_d2, NULL)) AS feedin_d2,
       avg(if(isfinite(feedin_d3), feedin_d3, NULL)) AS feedin_d3,
       avg(if(isfinite(measured_d2), measured_d2, NULL)) AS measured_d2,
       avg(if(isfinite(measured_d3), measured_d3, NULL)) AS measured_d3
FROM meter_inputs WHERE ts IS NOT NULL GROUP BY ALL
