WITH pairs AS (
    SELECT area_id, unnest(['d2', 'd3']) AS stage, unnest([plaus_d2_15m, plaus_d3_15m]) AS verdict,
           abs(consumption_gt - unnest([consumption_d2, consumption_d3])) > 0.027173 AS alert
    FROM {clean_consumption} JOIN plausibility USING (series_id, ts)
)
SELECT area_id, stage, count(*) AS n_rows, count(*) FILTER (verdict = -1) AS n_implausible,
       count(*) FILTER (alert) AS n_alerts, count(*) FILTER (alert AND verdict = -1) AS n_hits,
       100 * n_implausible / n_rows AS implausible_pct, 100 * n_alerts / n_rows AS alert_pct,
       n_hits / nullif(n_alerts, 0) AS "precision", n_hits / nullif(n_implausible, 0) AS recall
FROM pairs WHERE verdict IS NOT NULL GROUP BY area_id, stage
