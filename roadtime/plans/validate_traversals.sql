-- Status of every traversal row; all but one copy of identical rows are repeats.
WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY link_id, vehicle_id, travel_time, enter_time, leave_time) AS copy_no
    FROM link_traversals
),
known AS (SELECT DISTINCT link_id FROM road_links)
SELECT t.link_id, t.vehicle_id, t.travel_time, t.enter_time, t.leave_time,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN t.link_id IS NULL THEN 'null_link'
            WHEN enter_time IS NULL OR isnan(enter_time) OR leave_time IS NULL OR isnan(leave_time) THEN 'null_time'
            WHEN leave_time < enter_time THEN 'reversed'
            WHEN travel_time IS NULL OR isnan(travel_time) OR travel_time < 0 THEN 'bad_travel_time'
            WHEN abs(travel_time - (leave_time - enter_time)) > 0.5 THEN 'inconsistent'
            WHEN k.link_id IS NULL THEN 'unknown_link'
            WHEN vehicle_id IS NULL THEN 'null_vehicle'
            ELSE 'ok' END AS status
FROM t LEFT JOIN known k ON t.link_id = k.link_id
