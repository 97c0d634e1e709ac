-- Each sheet's header cells, and the same without outer white space.
SELECT *, regexp_replace(raw_header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
FROM (
    SELECT sheet_id, sheet_name, generate_subscripts(cells, 1)::INT AS col_no,
           unnest(cells) AS raw_header
    FROM (SELECT DISTINCT * FROM sheet_rows WHERE row_no = 1)
)
