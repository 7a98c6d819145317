-- Traffic on links missing from the network.
SELECT link_id, count(*) AS n_rows,
       min(CASE WHEN NOT isnan(leave_time) THEN leave_time END) AS first_leave,
       max(CASE WHEN NOT isnan(leave_time) THEN leave_time END) AS last_leave
FROM link_traversals t
WHERE NOT EXISTS (SELECT 1 FROM road_links r WHERE r.link_id = t.link_id)
GROUP BY link_id
