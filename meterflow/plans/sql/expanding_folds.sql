SELECT fold, reading_id, area_id, position, ts,
       CASE WHEN position < n - (4 - fold) * (n // 5) THEN 'train' ELSE 'validate' END AS fold_role
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM {area_positions})
WHERE n >= 5 AND position < n - (3 - fold) * (n // 5)
