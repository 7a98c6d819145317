-- Neighbours by direction at their shortest hop level, up to 5.
WITH RECURSIVE l AS (SELECT DISTINCT * FROM road_links),
step AS (
    SELECT 'OutLinks' AS direction, a.link_id AS src, b.link_id AS dst
    FROM l a JOIN l b ON a.to_node = b.from_node WHERE a.link_id <> b.link_id
    UNION ALL
    SELECT 'InLinks', b.link_id, a.link_id
    FROM l a JOIN l b ON a.to_node = b.from_node WHERE a.link_id <> b.link_id
),
walk(direction, link_id, neighbour_id, level) AS (
    SELECT direction, src, dst, 1 FROM step
    UNION
    SELECT w.direction, w.link_id, s.dst, w.level + 1
    FROM walk w JOIN step s ON w.direction = s.direction AND w.neighbour_id = s.src
    WHERE w.level < 5 AND s.dst <> w.link_id
),
nb AS (
    SELECT link_id, direction, CAST(min(level) AS INTEGER) AS level, neighbour_id
    FROM walk GROUP BY link_id, direction, neighbour_id
)
SELECT link_id, direction, level, neighbour_id FROM nb
