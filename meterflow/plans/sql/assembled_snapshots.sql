-- Per series and time, the newest valid feed message of each stage.
WITH valid AS (
    SELECT DISTINCT * REPLACE (lower(trim(stage, ' ')) AS stage) FROM snapshot_feed
    WHERE series_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(kwh)
      AND lower(trim(snapshot_feed.stage, ' ')) IN ('d2', 'd3', 'gt')
)
SELECT series_id, ts,
       last(kwh ORDER BY sent_at, message_id) FILTER (stage = 'd2') AS consumption_d2,
       last(kwh ORDER BY sent_at, message_id) FILTER (stage = 'd3') AS consumption_d3,
       last(kwh ORDER BY sent_at, message_id) FILTER (stage = 'gt') AS consumption_gt,
       consumption_gt - consumption_d2 AS error_d2, consumption_gt - consumption_d3 AS error_d3,
       count(*) AS n_messages, max(sent_at) AS last_sent_at
FROM valid GROUP BY series_id, ts
