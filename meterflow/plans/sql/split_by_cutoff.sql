SELECT reading_id, series_id, area_id, ts,
       max(ts) FILTER (position = n * 4 // 5) OVER (PARTITION BY area_id) AS cutoff_ts,
       CASE WHEN ts < cutoff_ts THEN 'train' ELSE 'test' END AS split
FROM {area_positions}
