WITH readings AS (
    SELECT series_id,
           (SELECT count(*) FROM plausibility AS o
            WHERE o.series_id = c.series_id AND o.ts = c.ts) AS p,
           (SELECT count(*) FROM meter_inputs AS o
            WHERE o.series_id = c.series_id AND o.ts = c.ts) AS m
    FROM consumption AS c
), everything AS (
    SELECT *, greatest(p, 1) * greatest(m, 1) AS copies FROM readings
    UNION ALL BY NAME
    SELECT series_id, check_id FROM plausibility ANTI JOIN consumption USING (series_id, ts)
    UNION ALL BY NAME
    SELECT series_id, input_id FROM meter_inputs ANTI JOIN consumption USING (series_id, ts)
)
SELECT series_id, count(copies) AS n_readings, coalesce(sum(copies), 0)::BIGINT AS n_merged,
       count(*) FILTER (copies > 1) AS n_multiplied,
       count(*) FILTER (p = 0) AS n_without_label, count(*) FILTER (m = 0) AS n_without_inputs,
       count(check_id) AS n_orphan_labels, count(input_id) AS n_orphan_inputs
FROM everything GROUP BY series_id
