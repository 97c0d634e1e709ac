WITH estimates AS (
    SELECT area_id, split, consumption_gt,
           consumption_d2 AS "D+2 baseline", consumption_d3 AS "D+3 baseline",
           avg(consumption_d2) OVER (PARTITION BY series_id ORDER BY position ROWS 3 PRECEDING)
               AS "Model"
    FROM {split_readings}
), scores AS (
    SELECT area_id, method, count(*) AS n_rows, avg(abs(consumption_gt - estimate)) AS mae,
           sqrt(avg((consumption_gt - estimate) ** 2)) AS rmse
    FROM (SELECT * FROM estimates WHERE split = 'test' AND COLUMNS(*) IS NOT NULL)
    UNPIVOT (estimate FOR method IN ("D+2 baseline", "D+3 baseline", "Model"))
    GROUP BY ALL
), bases AS (
    SELECT area_id, nullif(mae, 0) AS base FROM scores WHERE method = 'D+2 baseline'
)
SELECT scores.*, 100 * (base - mae) / base AS improvement_pct, mae / base AS mae_ratio
FROM scores JOIN bases USING (area_id)
