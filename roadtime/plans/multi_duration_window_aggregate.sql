-- Link windows at 100, 300, 900 and 3600 seconds.
WITH d(duration_s) AS (VALUES (100), (300), (900), (3600)),
g AS (
    SELECT duration_s, link_id, CAST(floor(leave_time / duration_s) AS BIGINT) AS wi,
           count(*) AS n_rows, avg(travel_time) AS travel_time
    FROM link_traversals, d
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2, 3
)
SELECT CAST(duration_s AS INTEGER) AS duration_s, link_id,
       make_timestamp(wi * duration_s * 1000000) AS window_start,
       make_timestamp((wi + 1) * duration_s * 1000000) AS window_end,
       n_rows, travel_time
FROM g
