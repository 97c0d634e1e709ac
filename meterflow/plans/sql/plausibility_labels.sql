SELECT reading_id, series_id, ts, anomaly_both,
       count(*) AS n_verdicts, count(*) FILTER (verdict = -1) AS n_failed,
       if(n_failed > 0, if(anomaly_both, 'tp', 'fn'), if(anomaly_both, 'fp', 'tn')) AS outcome
FROM {judged_flags} GROUP BY reading_id, series_id, ts, anomaly_both
