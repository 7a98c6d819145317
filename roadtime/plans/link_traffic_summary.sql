-- Per-link totals over the whole table.
WITH freeflow AS (
    SELECT DISTINCT link_id, length / free_speed AS freeflow_time
    FROM road_links
    WHERE length IS NOT NULL AND free_speed > 0 AND NOT isnan(free_speed)
),
s AS (
    SELECT link_id, count(*) AS n_rows, count(DISTINCT vehicle_id) AS n_vehicles,
           avg(travel_time) AS mean_travel_time,
           min(CASE WHEN NOT isnan(enter_time) THEN enter_time END) AS first_enter,
           max(CASE WHEN NOT isnan(leave_time) THEN leave_time END) AS last_leave
    FROM link_traversals
    GROUP BY link_id
)
SELECT s.link_id, n_rows, n_vehicles, mean_travel_time, first_enter, last_leave, f.freeflow_time
FROM s LEFT JOIN freeflow f USING (link_id)
