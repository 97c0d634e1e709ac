WITH sources(source_name, table_name) AS (
    VALUES ('target', 'consumption'), ('plaus', 'plausibility'), ('smart', 'meter_inputs'),
           ('pv', 'pv_generation'), ('weather', 'weather')
), widths AS (
    SELECT table_name, count(*) AS n_cols FROM information_schema.columns GROUP BY ALL
), stacked(table_name, id, ts) AS (
    SELECT 'consumption', series_id, ts FROM consumption
    UNION ALL SELECT 'plausibility', series_id, ts FROM plausibility
    UNION ALL SELECT 'meter_inputs', series_id, ts FROM meter_inputs
    UNION ALL SELECT 'pv_generation', area_id, ts FROM pv_generation
    UNION ALL SELECT 'weather', area_id, ts FROM weather
)
SELECT source_name, count(id) AS n_rows, n_cols, count(DISTINCT id) AS n_keys,
       count(id) - count(ts) AS n_missing_ts, count(*) FILTER (year(ts) = 2025) AS n_rows_2025,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM sources JOIN widths USING (table_name) LEFT JOIN stacked USING (table_name)
GROUP BY ALL
