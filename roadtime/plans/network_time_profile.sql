-- Network-wide traffic per 900-second window.
WITH g AS (
    SELECT CAST(floor(leave_time / 900) AS BIGINT) AS wi, count(*) AS n_rows,
           count(DISTINCT link_id) AS n_links, avg(travel_time) AS mean_travel_time
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1
)
SELECT make_timestamp(wi * 900000000) AS window_start, make_timestamp((wi + 1) * 900000000) AS window_end,
       n_rows, n_links, mean_travel_time
FROM g
