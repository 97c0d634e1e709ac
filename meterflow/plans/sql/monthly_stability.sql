SELECT area_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT series_id) AS n_series, count(consumption_gt) AS n_settled,
       avg(consumption_gt) AS gt_mean, stddev_samp(consumption_gt) AS gt_std,
       quantile_cont(consumption_gt, 0.5) AS gt_median, max(consumption_gt) AS gt_max,
       gt_max / nullif(gt_median, 0) AS peak_ratio
FROM {timed_readings} GROUP BY area_id, month_start
