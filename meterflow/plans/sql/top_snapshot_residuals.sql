SELECT row_number() OVER (ORDER BY abs(residual_d2) DESC, ts, reading_id)::INT AS rank,
       reading_id, series_id, ts, consumption_d2, consumption_gt, consumption_d3 AS estimate,
       residual_d2, abs(residual_d2) AS abs_residual_d2
FROM {split_readings} WHERE split = 'test' AND residual_d2 IS NOT NULL QUALIFY rank <= 10
