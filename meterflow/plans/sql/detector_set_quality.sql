SELECT area_id, set_name, count(*) AS n_labelled, count(*) FILTER (belongs) AS n_flagged,
       count(*) FILTER (belongs AND plaus_d2_15m = -1) AS n_implausible,
       count(*) FILTER (belongs AND plaus_d2_15m = 1) AS n_plausible,
       100 * n_implausible / nullif(n_flagged, 0) AS implausible_pct,
       100 * n_implausible / nullif(count(*) FILTER (plaus_d2_15m = -1), 0) AS coverage_pct
FROM {set_members} JOIN plausibility USING (series_id, ts)
WHERE plaus_d2_15m IS NOT NULL GROUP BY area_id, set_name
