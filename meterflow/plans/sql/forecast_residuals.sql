SELECT reading_id, series_id, ts,
       consumption_gt - consumption_d3 AS signed_error, abs(signed_error) AS abs_error,
       consumption_d2 - consumption_d3 AS residual_d2, abs(residual_d2) AS abs_residual_d2
FROM {clean_consumption}
