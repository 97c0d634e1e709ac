-- Each area's solar readings, averaged per time and carried forward onto the grid.
WITH means AS (
    SELECT area_id, ts,
           avg(if(isfinite(pv_d2), pv_d2, NULL)) AS pv_d2,
           avg(if(isfinite(pv_d3), pv_d3, NULL)) AS pv_d3
    FROM pv_generation WHERE ts IS NOT NULL GROUP BY ALL
), ticks AS (
    SELECT area_id,
           unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(ts)), max(ts),
                                  INTERVAL 15 MINUTE)) AS ts
    FROM means GROUP BY area_id
)
SELECT ticks.area_id, ticks.ts, means.ts AS source_ts, pv_d2, pv_d3
FROM ticks ASOF LEFT JOIN means ON ticks.area_id = means.area_id AND ticks.ts >= means.ts
