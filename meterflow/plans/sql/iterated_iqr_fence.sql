WITH RECURSIVE steps(series_id, n_rounds, kept, fence) AS (
    SELECT series_id, 0, list(abs(residual_d2)), 'Infinity'::DOUBLE
    FROM {split_readings} WHERE split = 'train' AND residual_d2 IS NOT NULL GROUP BY series_id
    UNION ALL
    SELECT series_id, n_rounds + 1, remaining, q3 + 1.5 * (q3 - q1)
    FROM (
        SELECT series_id, n_rounds, list_filter(kept, lambda x: x <= fence) AS remaining,
               list_aggregate(remaining, 'quantile_cont', 0.25) AS q1,
               list_aggregate(remaining, 'quantile_cont', 0.75) AS q3
        FROM steps WHERE n_rounds = 0 OR list_max(kept) > fence
    )
)
SELECT series_id, max(len(kept)) AS n_values, min(len(kept)) AS n_kept, max(n_rounds) AS n_rounds,
       arg_min(fence, steps.n_rounds) AS first_threshold,
       arg_max(fence, steps.n_rounds) AS final_threshold
FROM steps WHERE steps.n_rounds > 0 GROUP BY series_id
