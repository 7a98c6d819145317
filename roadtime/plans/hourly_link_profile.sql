-- Hourly volume and min/avg/max travel time per link.
SELECT link_id, CAST(floor(leave_time / 3600) AS INTEGER) AS hour,
       count(*) AS volume,
       min(travel_time) AS min_travel_time,
       avg(travel_time) AS avg_travel_time,
       max(travel_time) AS max_travel_time
FROM link_traversals
WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
GROUP BY 1, 2
