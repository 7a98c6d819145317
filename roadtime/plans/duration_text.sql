-- Traversal times as HH:MM:SS.mmm clock text.
WITH t AS (
    SELECT *,
           CASE WHEN enter_time >= 0 AND NOT isnan(enter_time) THEN CAST(round(enter_time * 1000) AS BIGINT) END AS e_ms,
           CASE WHEN leave_time >= 0 AND NOT isnan(leave_time) THEN CAST(round(leave_time * 1000) AS BIGINT) END AS l_ms,
           CASE WHEN travel_time >= 0 AND NOT isnan(travel_time) THEN CAST(round(travel_time * 1000) AS BIGINT) END AS t_ms
    FROM link_traversals
)
SELECT link_id, vehicle_id, enter_time, leave_time, travel_time,
       printf('%02d:%02d:%02d.%03d', e_ms // 3600000, (e_ms // 60000) % 60, (e_ms // 1000) % 60, e_ms % 1000) AS enter_clock,
       printf('%02d:%02d:%02d.%03d', l_ms // 3600000, (l_ms // 60000) % 60, (l_ms // 1000) % 60, l_ms % 1000) AS leave_clock,
       printf('%02d:%02d:%02d.%03d', t_ms // 3600000, (t_ms // 60000) % 60, (t_ms // 1000) % 60, t_ms % 1000) AS travel_clock
FROM t
