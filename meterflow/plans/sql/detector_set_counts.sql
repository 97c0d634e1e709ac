SELECT series_id, set_name, count(*) AS n_rows, count(*) FILTER (belongs) AS n_flagged,
       100 * n_flagged / n_rows AS flagged_pct
FROM {set_members} GROUP BY series_id, set_name
