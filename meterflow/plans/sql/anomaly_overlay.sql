SELECT detector, reading_id, series_id, ts, abs_residual_d2,
       if(raw, abs_residual_d2, NULL) AS marker
FROM {detector_flags} WHERE raw IS NOT NULL
