WITH cleaned AS (
    SELECT *, if(sheet_name IN (SELECT sheet_name FROM header_map WHERE source_name = 'weather'),
                 stripped, raw_header) AS header
    FROM {header_cells}
)
SELECT sheet_id, col_no, cleaned.raw_header, coalesce(short_name, header) AS column_name,
       short_name IS NOT NULL AS is_known
FROM cleaned
LEFT JOIN header_map AS known ON known.sheet_name = cleaned.sheet_name AND known.raw_header = header
