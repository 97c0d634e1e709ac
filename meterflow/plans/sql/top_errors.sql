SELECT area_id,
       row_number() OVER (PARTITION BY area_id
                          ORDER BY abs(signed_error) DESC, ts, reading_id)::INT AS rank,
       reading_id, series_id, ts, consumption_gt, consumption_d3 AS estimate,
       signed_error, abs(signed_error) AS abs_error
FROM {split_readings} WHERE split = 'test' AND signed_error IS NOT NULL QUALIFY rank <= 10
