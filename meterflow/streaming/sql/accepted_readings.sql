-- Readings whose time is later than that of every earlier arrival of their series.
SELECT * FROM {timed_readings}
QUALIFY (ts <= max(ts) OVER (PARTITION BY series_id ORDER BY reading_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
