WITH daily AS (
    SELECT area_id, ts::DATE AS reading_date, count(*) AS n_rows,
           avg(abs(e)) AS mae, avg(e) AS bias, max(abs(e)) AS max_error
    FROM (SELECT *, consumption_gt - consumption_d3 AS e FROM {timed_readings})
    WHERE e IS NOT NULL GROUP BY ALL
)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY mae DESC, reading_date)::INT AS rank,
       * EXCLUDE (area_id)
FROM daily QUALIFY rank <= 10
