-- Mean travel time per link and 300-second leave-time window, with link attributes.
WITH windows AS (
    SELECT link_id, CAST(floor(leave_time / 300) AS BIGINT) AS wi,
           count(*) AS n_rows, avg(travel_time) AS travel_time
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2
),
links AS (SELECT DISTINCT * FROM road_links)
SELECT w.link_id,
       make_timestamp(w.wi * 300000000) AS window_start,
       make_timestamp((w.wi + 1) * 300000000) AS window_end,
       w.travel_time, w.n_rows,
       l.length, l.capacity, l.flow_capacity, l.lanes, l.free_speed
FROM windows w JOIN links l USING (link_id)
