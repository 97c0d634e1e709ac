WITH means AS (
    SELECT area_id, ts,
           avg(if(isfinite(temp_d2), temp_d2, NULL)) AS temp_d2,
           avg(if(isfinite(temp_d3), temp_d3, NULL)) AS temp_d3,
           avg(if(isfinite(rad_d2), rad_d2, NULL)) AS rad_d2,
           avg(if(isfinite(rad_d3), rad_d3, NULL)) AS rad_d3
    FROM weather WHERE ts IS NOT NULL GROUP BY ALL
), ticks AS (
    SELECT area_id,
           unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(ts)), max(ts),
                                  INTERVAL 15 MINUTE)) AS ts
    FROM means GROUP BY area_id
)
SELECT ticks.area_id, ticks.ts, means.ts AS source_ts, temp_d2, temp_d3, rad_d2, rad_d3
FROM ticks ASOF LEFT JOIN means ON ticks.area_id = means.area_id AND ticks.ts >= means.ts
