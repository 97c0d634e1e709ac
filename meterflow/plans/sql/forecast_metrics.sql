SELECT series_id, count(*) AS n_rows, avg(abs(signed_error)) AS mae,
       sqrt(avg(signed_error ** 2)) AS rmse,
       CASE WHEN count(DISTINCT consumption_gt) > 1
            THEN 1 - avg(signed_error ** 2) / var_pop(consumption_gt) END AS r2,
       100 * avg(CASE WHEN abs(consumption_gt) > 1e-6 THEN abs(signed_error / consumption_gt) END)
           AS mape
FROM {split_readings} WHERE split = 'test' AND signed_error IS NOT NULL GROUP BY series_id
