-- Positive-travel-time flag as boolean and as 0/1.
SELECT link_id, vehicle_id, travel_time,
       travel_time > 0 AND NOT isnan(travel_time) AS moving,
       CAST(travel_time > 0 AND NOT isnan(travel_time) AS DOUBLE) AS moving_indicator
FROM link_traversals
