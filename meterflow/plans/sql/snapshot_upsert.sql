WITH kept AS (
    SELECT * FROM {timed_readings}
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY reading_id DESC) = 1
)
SELECT series_id, ts,
       coalesce(sent.consumption_gt, kept.consumption_gt) AS consumption_gt,
       coalesce(sent.consumption_d2, kept.consumption_d2) AS consumption_d2,
       coalesce(sent.consumption_d3, kept.consumption_d3) AS consumption_d3,
       CASE WHEN reading_id IS NULL THEN 'inserted'
            WHEN n_messages > 0 THEN 'updated' ELSE 'kept' END AS change_type
FROM kept FULL JOIN {assembled_snapshots} AS sent USING (series_id, ts)
