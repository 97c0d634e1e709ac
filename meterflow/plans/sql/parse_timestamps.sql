WITH time_columns AS (
    SELECT sheet_id, min(col_no) AS col_no FROM {header_cells}
    WHERE if(sheet_name = 'Inputs_Weather', stripped, raw_header) = 'Timestamp' GROUP BY sheet_id
), parsed AS (
    SELECT DISTINCT sheet_id, row_no, cells[col_no] AS raw_text, trim(raw_text, ' ') AS trimmed,
           if(regexp_full_match(trimmed, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?'),
              try_strptime(replace(trimmed, 'T', ' '),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']), NULL) AS ts
    FROM sheet_rows JOIN time_columns USING (sheet_id) WHERE row_no > 1
)
SELECT sheet_id, row_no, raw_text,
       CASE WHEN coalesce(trimmed, '') = '' THEN 'missing' WHEN ts IS NULL THEN 'bad' ELSE 'ok' END
           AS status,
       ts
FROM parsed
