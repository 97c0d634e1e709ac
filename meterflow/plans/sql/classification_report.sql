WITH pairs AS (
    SELECT unnest(['z', 'iqr', 'both']) AS detector, verdict = -1 AS actual,
           unnest([anomaly_z_clean, anomaly_iqr_clean, anomaly_both]) AS predicted
    FROM {judged_flags}
), counts AS (
    SELECT detector, if(positive, 'implausible', 'plausible') AS line_name,
           count(*) FILTER (actual = positive AND predicted = positive) AS correct,
           count(*) FILTER (predicted = positive) AS claimed,
           count(*) FILTER (actual = positive) AS support,
           avg((actual = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([true, false]) AS positive FROM pairs) GROUP BY ALL
), classes AS (
    SELECT detector, line_name,
           correct / greatest(claimed, 1) AS "precision", correct / greatest(support, 1) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           support, accuracy
    FROM counts WHERE claimed + support > 0
)
SELECT * FROM classes
UNION ALL
SELECT detector, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT detector, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY detector, accuracy
