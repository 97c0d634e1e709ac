WITH measured AS (
    SELECT * FROM (
        SELECT area_id, consumption_gt, consumption_d3 - consumption_d2 AS delta_d3_d2
        FROM {clean_consumption}
    ) UNPIVOT (v FOR column_name IN (consumption_gt, delta_d3_d2))
), ranges AS (
    SELECT area_id, column_name,
           min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM measured GROUP BY ALL
), counts AS (
    SELECT area_id, column_name, least(floor(50 * (v - lo) / (hi - lo)), 49)::INT AS bin_no,
           count(*) AS n
    FROM measured JOIN ranges USING (area_id, column_name) GROUP BY ALL
)
SELECT area_id, column_name, bin_no,
       lo + bin_no * (hi - lo) / 50 AS bin_lo, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_hi,
       coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (area_id, column_name, bin_no)
