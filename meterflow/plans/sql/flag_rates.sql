SELECT series_id, detector, count(*) FILTER (raw) AS n_true, count(*) FILTER (NOT raw) AS n_false,
       count(*) - count(raw) AS n_null, 100 * n_true / nullif(n_true + n_false, 0) AS flagged_pct,
       count(*) FILTER (clean) AS n_clean,
       100 * (n_true - n_clean) / greatest(n_true, 1) AS removed_pct
FROM {detector_flags} GROUP BY series_id, detector
