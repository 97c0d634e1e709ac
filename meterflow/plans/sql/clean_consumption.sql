-- The consumption table with NaN turned to null.
SELECT reading_id, series_id, area_id, ts,
       if(isfinite(consumption_gt), consumption_gt, NULL) AS consumption_gt,
       if(isfinite(consumption_d2), consumption_d2, NULL) AS consumption_d2,
       if(isfinite(consumption_d3), consumption_d3, NULL) AS consumption_d3
FROM consumption
