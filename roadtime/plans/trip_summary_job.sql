-- Each vehicle's links in order, with the trip's distance, delay and breaks.
WITH links AS (SELECT DISTINCT link_id, from_node, to_node, length, free_speed FROM road_links),
visits AS (
    SELECT DISTINCT link_id, vehicle_id, enter_time, leave_time
    FROM link_traversals
    WHERE link_id IS NOT NULL AND vehicle_id IS NOT NULL AND isfinite(enter_time) AND isfinite(leave_time)
      AND enter_time <= leave_time
),
steps AS (
    SELECT v.*, l.from_node, l.length, CASE WHEN l.free_speed > 0 THEN l.length / l.free_speed END AS freeflow_time,
           lag(l.to_node) OVER trip AS node_before, row_number() OVER trip AS place
    FROM visits v LEFT JOIN links l USING (link_id)
    WINDOW trip AS (PARTITION BY vehicle_id ORDER BY enter_time, leave_time, link_id)
)
SELECT vehicle_id, list(link_id ORDER BY place) AS route, CAST(count(*) AS INTEGER) AS n_links,
       min(enter_time) AS depart_time, max(leave_time) AS arrive_time,
       max(leave_time) - min(enter_time) AS duration,
       CASE WHEN count(length) = count(*) THEN sum(length) END AS distance,
       CASE WHEN count(freeflow_time) = count(*) THEN max(leave_time) - min(enter_time) - sum(freeflow_time) END AS delay,
       CAST(count(*) FILTER (place > 1 AND node_before IS DISTINCT FROM from_node OR place > 1 AND from_node IS NULL) AS INTEGER) AS n_breaks
FROM steps
GROUP BY vehicle_id
