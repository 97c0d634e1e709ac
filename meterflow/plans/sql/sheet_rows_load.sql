WITH layouts AS (
    SELECT sheet_id, map(list(column_name), list(col_no)) AS place
    FROM (SELECT sheet_id, column_name, min(col_no) AS col_no
          FROM {normalize_headers} WHERE is_known GROUP BY ALL)
    GROUP BY sheet_id
), sources AS (
    SELECT DISTINCT sheet_id, source_name
    FROM sheet_rows JOIN header_map USING (sheet_name) WHERE row_no = 1
), parsed AS (
    SELECT sheet_id, row_no, series_id, source_name, place,
           trim(cells[place['ts']], ' ') AS time_text,
           [if(regexp_full_match(c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(try_cast(c AS DOUBLE)), try_cast(c AS DOUBLE), NULL) FOR c IN cells]
               AS reals,
           [if(regexp_full_match(c, ' *[+-]?\d+ *'), try_cast(c AS INT), NULL) FOR c IN cells]
               AS wholes
    FROM (SELECT DISTINCT * FROM sheet_rows WHERE row_no > 1)
    JOIN layouts USING (sheet_id) JOIN sources USING (sheet_id)
)
SELECT sheet_id, row_no, series_id, source_name,
       try_strptime(replace(time_text, 'T', ' '),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS ts,
       reals[place['consumption_gt']] AS consumption_gt,
       reals[place['consumption_d2']] AS consumption_d2,
       reals[place['consumption_d3']] AS consumption_d3,
       wholes[place['plaus_d2_15m']] AS plaus_d2_15m, wholes[place['plaus_d3_15m']] AS plaus_d3_15m,
       reals[place['feedin_d2']] AS feedin_d2, reals[place['feedin_d3']] AS feedin_d3,
       reals[place['measured_d2']] AS measured_d2, reals[place['measured_d3']] AS measured_d3,
       reals[place['pv_d2']] AS pv_d2, reals[place['pv_d3']] AS pv_d3,
       reals[place['temp_d2']] AS temp_d2, reals[place['temp_d3']] AS temp_d3,
       reals[place['rad_d2']] AS rad_d2, reals[place['rad_d3']] AS rad_d3
FROM parsed
WHERE ts IS NOT NULL
  AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?')
