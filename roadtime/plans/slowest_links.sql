-- The 20 links with the largest total delay over free-flow time.
WITH freeflow AS (
    SELECT DISTINCT link_id, length / free_speed AS freeflow_time
    FROM road_links
    WHERE length IS NOT NULL AND free_speed > 0 AND NOT isnan(free_speed)
),
d AS (
    SELECT t.link_id, count(*) AS n_rows, f.freeflow_time,
           sum(t.travel_time - f.freeflow_time) AS total_delay
    FROM link_traversals t JOIN freeflow f USING (link_id)
    WHERE t.travel_time IS NOT NULL AND NOT isnan(t.travel_time)
    GROUP BY t.link_id, f.freeflow_time
)
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, link_id) AS INTEGER) AS rank,
       link_id, n_rows, freeflow_time, total_delay
FROM d
ORDER BY total_delay DESC, link_id
LIMIT 20
