SELECT reading_id, series_id, ts,
       row_number() OVER (ORDER BY ts NULLS LAST, series_id, reading_id) - 1 AS position,
       row_number() OVER (PARTITION BY series_id ORDER BY ts NULLS LAST, reading_id) - 1
           AS series_position
FROM consumption
