-- Links without a successor or without a predecessor.
WITH l AS (SELECT DISTINCT * FROM road_links),
f AS (
    SELECT l.link_id,
           EXISTS (SELECT 1 FROM l b WHERE b.from_node = l.to_node AND b.link_id <> l.link_id) AS has_successor,
           EXISTS (SELECT 1 FROM l b WHERE b.to_node = l.from_node AND b.link_id <> l.link_id) AS has_predecessor
    FROM l
)
SELECT link_id, has_successor, has_predecessor FROM f WHERE NOT has_successor OR NOT has_predecessor
