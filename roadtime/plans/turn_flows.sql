-- Movements between links that follow each other, and their share of all that leave the first.
WITH links AS (SELECT DISTINCT link_id, from_node, to_node FROM road_links),
visits AS (
    SELECT DISTINCT link_id, vehicle_id, enter_time, leave_time
    FROM link_traversals
    WHERE link_id IS NOT NULL AND vehicle_id IS NOT NULL AND isfinite(enter_time) AND isfinite(leave_time)
      AND enter_time <= leave_time
),
moves AS (
    SELECT a.link_id, b.link_id AS next_link_id, count(*) AS n
    FROM visits a JOIN visits b ON a.vehicle_id = b.vehicle_id AND a.leave_time = b.enter_time
    GROUP BY 1, 2
),
flows AS (
    SELECT a.link_id, b.link_id AS next_link_id, coalesce(m.n, 0) AS n_movements
    FROM links a JOIN links b ON a.to_node = b.from_node AND a.link_id <> b.link_id
    LEFT JOIN moves m ON m.link_id = a.link_id AND m.next_link_id = b.link_id
)
SELECT link_id, next_link_id, n_movements,
       n_movements / nullif(CAST(sum(n_movements) OVER (PARTITION BY link_id) AS DOUBLE), 0) AS share
FROM flows
