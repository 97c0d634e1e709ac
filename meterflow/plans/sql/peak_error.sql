SELECT series_id, reading_id, ts, abs(signed_error) AS abs_error
FROM {split_readings} WHERE split = 'test' AND signed_error IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY abs_error DESC, ts, reading_id) = 1
