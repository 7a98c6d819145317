-- Distinct traversal rows.
SELECT DISTINCT link_id, vehicle_id, travel_time, enter_time, leave_time FROM link_traversals
