WITH latest AS (
    SELECT *, coalesce(consumption_gt, consumption_d3, consumption_d2) AS best
    FROM {clean_consumption}
    WHERE ts = time_bucket(INTERVAL 15 MINUTE, ts)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY reading_id DESC) = 1
)
SELECT area_id, ts, count(*) AS n_series, count(consumption_gt) AS n_settled,
       count(consumption_d3) FILTER (consumption_gt IS NULL) AS n_from_d3,
       count(*) FILTER (consumption_gt IS NULL AND consumption_d3 IS NULL) AS n_from_d2,
       avg(best) AS mean_kwh
FROM latest WHERE best IS NOT NULL GROUP BY ALL
