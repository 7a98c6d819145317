-- Status of every network row.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY link_id, from_node, to_node, length, capacity,
                                              flow_capacity, lanes, free_speed) AS copy_no
    FROM road_links
)
SELECT link_id, from_node, to_node, length, capacity, flow_capacity, lanes, free_speed,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN capacity IS NULL OR isnan(capacity) OR flow_capacity IS NULL OR isnan(flow_capacity)
                 OR lanes IS NULL OR isnan(lanes) OR free_speed IS NULL OR isnan(free_speed) THEN 'missing_attribute'
            WHEN length IS NULL OR length < 0 OR capacity <= 0 OR lanes <= 0 OR free_speed <= 0 THEN 'bad_value'
            ELSE 'ok' END AS status
FROM r
