-- The 10 windows with the smallest absolute free-flow error.
WITH windows AS (
    SELECT link_id, CAST(floor(leave_time / 300) AS BIGINT) AS wi,
           count(*) AS n_rows, avg(travel_time) AS travel_time
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2
),
freeflow AS (
    SELECT DISTINCT link_id, length / free_speed AS freeflow_time
    FROM road_links
    WHERE length IS NOT NULL AND free_speed > 0 AND NOT isnan(free_speed)
),
scored AS (
    SELECT w.link_id,
           make_timestamp(w.wi * 300000000) AS window_start,
           make_timestamp((w.wi + 1) * 300000000) AS window_end,
           w.travel_time,
           f.freeflow_time AS Predictedtravel_time,
           abs(w.travel_time - f.freeflow_time) AS absErr,
           CASE WHEN w.travel_time <> 0 THEN 100.0 * (w.travel_time - f.freeflow_time) / w.travel_time END AS percentErr
    FROM windows w JOIN freeflow f USING (link_id)
    WHERE w.travel_time IS NOT NULL AND NOT isnan(w.travel_time)
)
SELECT CAST(row_number() OVER (ORDER BY absErr ASC, link_id, window_start) AS INTEGER) AS rank, link_id, window_start, window_end, travel_time, Predictedtravel_time, absErr, percentErr
FROM scored
ORDER BY absErr ASC, link_id, window_start
LIMIT 10
