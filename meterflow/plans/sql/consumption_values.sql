-- One row per reading and consumption column.
SELECT series_id, area_id, column_name, v
FROM {clean_consumption}
UNPIVOT INCLUDE NULLS (v FOR column_name IN (consumption_gt, consumption_d2, consumption_d3))
