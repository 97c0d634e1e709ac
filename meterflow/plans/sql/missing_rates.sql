WITH absent AS (
    SELECT area_id,
           COLUMNS(* EXCLUDE (series_id, position, area_id, reading_id, check_id, input_id))
               IS NULL AS '\0'
    FROM {prepared_dataset}
), counts AS (
    SELECT area_id, column_name, count(*) FILTER (missing) AS n_missing, count(*) AS n_rows
    FROM absent UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (area_id))))
    GROUP BY ALL
)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY n_missing DESC, column_name)::INT AS rank,
       column_name, n_missing, n_missing / n_rows AS missing_share
FROM counts QUALIFY rank <= 15
