-- Unbroken runs of 300-second windows that take at least twice the free-flow time.
WITH windows AS (
    SELECT link_id, CAST(floor(leave_time / 300) AS BIGINT) AS wi, avg(travel_time) AS travel_time
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2
),
freeflow AS (
    SELECT DISTINCT link_id, length / free_speed AS freeflow_time
    FROM road_links
    WHERE length IS NOT NULL AND free_speed > 0 AND NOT isnan(free_speed)
),
congested AS (
    SELECT link_id, wi, travel_time / freeflow_time AS ratio,
           wi - row_number() OVER (PARTITION BY link_id ORDER BY wi) AS run
    FROM windows JOIN freeflow USING (link_id)
    WHERE isfinite(travel_time / freeflow_time) AND round(travel_time / freeflow_time, 9) >= 2
)
SELECT link_id, make_timestamp(min(wi) * 300000000) AS episode_start, make_timestamp((max(wi) + 1) * 300000000) AS episode_end,
       CAST(count(*) AS INTEGER) AS n_windows, max(ratio) AS peak_ratio, avg(ratio) AS mean_ratio
FROM congested
GROUP BY link_id, run
