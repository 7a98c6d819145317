-- The link metadata table, zero-filled.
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
attrs AS (
    SELECT link_id AS neighbour_id, 'Length' AS attribute, length AS value FROM l
    UNION ALL SELECT link_id, 'Capacity', capacity FROM l
    UNION ALL SELECT link_id, 'FlowCapacity', flow_capacity FROM l
    UNION ALL SELECT link_id, 'Lanes', lanes FROM l
    UNION ALL SELECT link_id, 'FreeSpeed', free_speed FROM l
),
agg AS (
    SELECT nb.link_id, nb.direction, nb.level, a.attribute,
           count(v) AS n_values, sum(v) AS total, min(v) AS min, max(v) AS max,
           median(v) AS median, avg(v) AS avg, stddev_pop(v) AS std
    FROM nb JOIN (SELECT neighbour_id, attribute, CASE WHEN NOT isnan(value) THEN value END AS v FROM attrs) a
         ON nb.neighbour_id = a.neighbour_id
    GROUP BY 1, 2, 3, 4
),
grid AS (
    SELECT l.link_id, d.direction, d.d_idx, a.attribute, a.a_idx, CAST(lv.level AS INTEGER) AS level
    FROM l,
         (VALUES ('OutLinks', 0), ('InLinks', 1)) d(direction, d_idx),
         (VALUES ('Length', 0), ('Capacity', 1), ('FlowCapacity', 2), ('Lanes', 3), ('FreeSpeed', 4)) a(attribute, a_idx),
         (SELECT unnest(range(1, 6)) AS level) lv
),
stats AS (
    SELECT g.link_id, g.direction, g.d_idx, g.attribute, g.a_idx, g.level,
           coalesce(s.n_values, 0) AS n_values,
           CASE WHEN s.n_values > 0 THEN s.total ELSE 0 END AS total,
           CASE WHEN s.n_values > 0 THEN s.min ELSE 0 END AS min,
           CASE WHEN s.n_values > 0 THEN s.max ELSE 0 END AS max,
           CASE WHEN s.n_values > 0 THEN s.median ELSE 0 END AS median,
           CASE WHEN s.n_values > 0 THEN s.avg ELSE 0 END AS avg,
           CASE WHEN s.n_values > 0 THEN s.std ELSE 0 END AS std
    FROM grid g LEFT JOIN agg s
         ON g.link_id = s.link_id AND g.direction = s.direction AND g.level = s.level AND g.attribute = s.attribute
),
deg_out AS (SELECT from_node AS node, count(*) AS n FROM l GROUP BY 1),
deg_in AS (SELECT to_node AS node, count(*) AS n FROM l GROUP BY 1),
degrees AS (
    SELECT l.link_id,
           CAST(coalesce(fi.n, 0) AS INTEGER) AS FromNode_InLinksSize,
           CAST(coalesce(fo.n, 0) AS INTEGER) AS FromNode_OutLinksSize,
           CAST(coalesce(fi.n, 0) + coalesce(fo.n, 0) AS INTEGER) AS FromNode_TotalLinksSize,
           CAST(coalesce(ti.n, 0) AS INTEGER) AS ToNode_InLinksSize,
           CAST(coalesce(to_.n, 0) AS INTEGER) AS ToNode_OutLinksSize,
           CAST(coalesce(ti.n, 0) + coalesce(to_.n, 0) AS INTEGER) AS ToNode_TotalLinksSize
    FROM l
    LEFT JOIN deg_in fi ON fi.node = l.from_node
    LEFT JOIN deg_out fo ON fo.node = l.from_node
    LEFT JOIN deg_in ti ON ti.node = l.to_node
    LEFT JOIN deg_out to_ ON to_.node = l.to_node
),
per_link AS (
    SELECT link_id,
           flatten(list([total, min, max, median, avg, std] ORDER BY d_idx, a_idx, level)) AS neighbour_stats,
           list(CASE WHEN d_idx = 0 AND attribute = 'FlowCapacity' THEN total END ORDER BY level)
               FILTER (WHERE d_idx = 0 AND attribute = 'FlowCapacity') AS out_fc,
           list(total ORDER BY level) FILTER (WHERE d_idx = 1 AND attribute = 'FlowCapacity') AS in_fc
    FROM stats
    GROUP BY link_id
)
SELECT l.link_id,
       coalesce(CASE WHEN isnan(l.length) THEN 0 ELSE l.length END, 0) AS length,
       coalesce(CASE WHEN isnan(l.capacity) THEN 0 ELSE l.capacity END, 0) AS capacity,
       coalesce(CASE WHEN isnan(l.flow_capacity) THEN 0 ELSE l.flow_capacity END, 0) AS flow_capacity,
       coalesce(CASE WHEN isnan(l.lanes) THEN 0 ELSE l.lanes END, 0) AS lanes,
       coalesce(CASE WHEN isnan(l.free_speed) THEN 0 ELSE l.free_speed END, 0) AS free_speed,
       d.FromNode_InLinksSize, d.FromNode_OutLinksSize, d.FromNode_TotalLinksSize,
       d.ToNode_InLinksSize, d.ToNode_OutLinksSize, d.ToNode_TotalLinksSize,
       list_transform(p.neighbour_stats, lambda v: coalesce(CASE WHEN isnan(v) THEN 0 ELSE v END, 0)) AS neighbour_stats,
       list_transform(range(1, 6), lambda k: coalesce(CASE WHEN p.in_fc[k] = 0 THEN NULL ELSE p.out_fc[k] / p.in_fc[k] END, 0)) AS flow_capacity_out_in_ratio
FROM l JOIN degrees d ON l.link_id = d.link_id JOIN per_link p ON l.link_id = p.link_id
