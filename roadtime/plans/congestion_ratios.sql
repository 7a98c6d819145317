-- Observed mean travel time over free-flow time per link and 300-second window.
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
)
SELECT w.link_id, make_timestamp(w.wi * 300000000) AS window_start, w.travel_time, f.freeflow_time,
       w.travel_time / f.freeflow_time AS congestion_ratio
FROM windows w JOIN freeflow f USING (link_id)
WHERE w.travel_time IS NOT NULL
