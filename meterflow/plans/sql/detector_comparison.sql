WITH pairs AS (
    SELECT unnest(['z', 'iqr', 'both', 'settled_iqr']) AS detector, verdict,
           unnest([anomaly_z_clean, anomaly_iqr_clean, anomaly_both, anomaly_flag = 1]) AS alert
    FROM {judged_flags} JOIN {settled_iqr_flags} USING (reading_id)
)
SELECT detector, count(verdict) AS n_rows, count(*) FILTER (verdict = -1) AS n_implausible,
       count(*) FILTER (alert) AS n_alerts, count(*) FILTER (alert AND verdict = -1) AS n_hits,
       n_hits / nullif(n_alerts, 0) AS "precision", n_hits / nullif(n_implausible, 0) AS recall
FROM (SELECT unnest(['z', 'iqr', 'both', 'settled_iqr']) AS detector)
LEFT JOIN pairs USING (detector) GROUP BY detector
