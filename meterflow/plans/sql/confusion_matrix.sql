SELECT series_id,
       count(*) FILTER (NOT anomaly_both AND verdict <> -1) AS tn,
       count(*) FILTER (anomaly_both AND verdict <> -1) AS fp,
       count(*) FILTER (NOT anomaly_both AND verdict = -1) AS fn,
       count(*) FILTER (anomaly_both AND verdict = -1) AS tp
FROM {judged_flags} GROUP BY series_id
