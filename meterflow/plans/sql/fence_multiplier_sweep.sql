WITH multipliers AS (
    SELECT unnest([1, 1.5, 2, 2.5, 3])::DOUBLE AS multiplier
), islands AS (
    SELECT series_id, ts, multiplier,
           (abs(residual_d2) > q3 + multiplier * iqr) IS TRUE AS above,
           count(*) FILTER (NOT above)
               OVER (PARTITION BY series_id, multiplier ORDER BY position) AS island
    FROM (SELECT *, unnest([1, 1.5, 2, 2.5, 3])::DOUBLE AS multiplier FROM {split_readings})
    LEFT JOIN {iqr_fence} USING (series_id)
    WHERE split = 'test'
), runs AS (
    SELECT series_id, ts, multiplier,
           if(above, count(*) FILTER (above) OVER (PARTITION BY series_id, multiplier, island), 0)
               AS run_length
    FROM islands
), pairs AS (
    SELECT multiplier, run_length, plaus_d2_15m = -1 AS failed
    FROM runs JOIN plausibility USING (series_id, ts)
)
SELECT multiplier, min_run,
       count(*) FILTER (run_length < min_run AND NOT failed) AS tn,
       count(*) FILTER (run_length >= min_run AND NOT failed) AS fp,
       count(*) FILTER (run_length < min_run AND failed) AS fn,
       count(*) FILTER (run_length >= min_run AND failed) AS tp,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM (SELECT multiplier, unnest([1, 2, 4]) AS min_run FROM multipliers)
LEFT JOIN pairs USING (multiplier) GROUP BY multiplier, min_run
