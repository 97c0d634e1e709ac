-- Readings that have a time, with their D+2 residual against D+3.
SELECT *, consumption_d2 - consumption_d3 AS residual_d2
FROM {clean_consumption}
WHERE ts IS NOT NULL
