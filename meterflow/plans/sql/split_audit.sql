SELECT series_id,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
       100 * n_test / count(*) AS test_pct,
       min(ts) FILTER (split = 'train') AS train_start,
       max(ts) FILTER (split = 'train') AS train_end,
       min(ts) FILTER (split = 'test') AS test_start,
       max(ts) FILTER (split = 'test') AS test_end,
       train_end < test_start AS is_causal
FROM {split_readings} GROUP BY series_id
