WITH measures AS (
    SELECT position, COLUMNS('_(gt|d2|d3)')::DOUBLE FROM {prepared_dataset}
    -- One uncounted row, so that an empty table still gets its 16 lines.
    UNION ALL BY NAME SELECT NULL AS position
)
SELECT column_name, count(position) AS n_rows, count(position) - count(v) AS n_missing,
       count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v < 0) AS n_negative,
       n_missing / nullif(n_rows, 0) AS missing_share, 100 * n_zero / nullif(n_rows, 0) AS zero_pct,
       avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM measures UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (position))))
GROUP BY column_name
