-- Hourly mean speed per link against free speed.
WITH l AS (SELECT DISTINCT link_id, length, free_speed FROM road_links WHERE length IS NOT NULL),
t AS (
    SELECT link_id, CAST(floor(leave_time / 3600) AS INTEGER) AS hour, count(*) AS n_rows,
           avg(1.0 / travel_time) AS mean_inv_tt
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
      AND travel_time IS NOT NULL AND NOT isnan(travel_time) AND travel_time > 0
    GROUP BY 1, 2
)
SELECT t.link_id, t.hour, t.n_rows, l.length * t.mean_inv_tt AS mean_speed, l.free_speed,
       CASE WHEN l.free_speed > 0 THEN l.length * t.mean_inv_tt / l.free_speed END AS speed_ratio
FROM t JOIN l ON t.link_id = l.link_id
