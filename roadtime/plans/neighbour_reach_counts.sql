-- Neighbours reached at and within each level.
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
),
grid AS (
    SELECT l.link_id, d.direction, CAST(lv.level AS INTEGER) AS level
    FROM l, (VALUES ('OutLinks'), ('InLinks')) d(direction), (SELECT unnest(range(1, 6)) AS level) lv
),
c AS (SELECT link_id, direction, level, count(*) AS n FROM nb GROUP BY 1, 2, 3)
SELECT g.link_id, g.direction, g.level, coalesce(c.n, 0) AS at_level,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.link_id, g.direction ORDER BY g.level) AS BIGINT) AS within_level
FROM grid g LEFT JOIN c ON g.link_id = c.link_id AND g.direction = c.direction AND g.level = c.level
