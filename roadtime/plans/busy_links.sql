-- Links with more than 1000 traversal rows.
SELECT link_id, count(*) AS n_rows FROM link_traversals GROUP BY link_id HAVING count(*) > 1000
