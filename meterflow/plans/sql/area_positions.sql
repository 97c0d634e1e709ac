-- Each area's settled readings of 2025 in one time order.
SELECT reading_id, series_id, area_id, ts,
       row_number() OVER (PARTITION BY area_id ORDER BY ts, reading_id) - 1 AS position,
       count(*) OVER (PARTITION BY area_id) AS n
FROM {split_readings}
