-- Links entering and leaving each link's end nodes.
WITH l AS (SELECT DISTINCT * FROM road_links),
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
)
SELECT * FROM degrees
