-- Traversal rows with a NULL field and the names of the NULL columns.
SELECT link_id, vehicle_id, travel_time, enter_time, leave_time,
       list_filter([CASE WHEN link_id IS NULL THEN 'link_id' END,
                    CASE WHEN vehicle_id IS NULL THEN 'vehicle_id' END,
                    CASE WHEN travel_time IS NULL THEN 'travel_time' END,
                    CASE WHEN enter_time IS NULL THEN 'enter_time' END,
                    CASE WHEN leave_time IS NULL THEN 'leave_time' END], lambda x: x IS NOT NULL) AS null_columns
FROM link_traversals
WHERE link_id IS NULL OR vehicle_id IS NULL OR travel_time IS NULL OR enter_time IS NULL OR leave_time IS NULL
