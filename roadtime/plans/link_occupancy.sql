-- Other usable rows on the same link at each usable row's enter time (interval count).
WITH u AS (
    SELECT DISTINCT link_id, vehicle_id, travel_time, enter_time, leave_time
    FROM link_traversals
    WHERE link_id IS NOT NULL AND enter_time IS NOT NULL AND NOT isnan(enter_time)
      AND leave_time IS NOT NULL AND NOT isnan(leave_time) AND enter_time <= leave_time
),
own AS (
    SELECT u.*,
           CAST((SELECT count(*) FROM u s
                 WHERE s.link_id = u.link_id AND s.enter_time <= u.enter_time AND u.enter_time < s.leave_time)
                - CASE WHEN u.enter_time < u.leave_time THEN 1 ELSE 0 END AS DOUBLE) AS vehicles_on_road
    FROM u
)
SELECT * FROM own
