-- Hourly averages of the statistics against those of traversals.
WITH typed AS (
    SELECT TRY_CAST(trunc(TRY_CAST(trim(link) AS DOUBLE)) AS INTEGER) AS link,
           TRY_CAST(trunc(TRY_CAST(trim(hour) AS DOUBLE)) AS INTEGER) AS hour,
           TRY_CAST(trim(length) AS DOUBLE) AS length,
           TRY_CAST(trim(freespeed) AS DOUBLE) AS freespeed,
           TRY_CAST(trim(capacity) AS DOUBLE) AS capacity,
           TRY_CAST(trim(volume) AS DOUBLE) AS volume,
           TRY_CAST(trim(traveltime) AS DOUBLE) AS traveltime
    FROM hourly_link_stats
    WHERE stat = 'AVG' AND hour <> '0.0 - 30.0'
),
l AS (
    SELECT CAST(link AS BIGINT) AS link_id, hour,
           avg(CASE WHEN NOT isnan(traveltime) THEN traveltime END) AS hourly_avg,
           max(volume) AS hourly_volume
    FROM typed
    WHERE link IS NOT NULL AND hour IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT link_id, CAST(floor(leave_time / 3600) AS INTEGER) AS hour,
           avg(travel_time) AS traversal_avg, count(*) AS traversal_volume
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2
)
SELECT l.link_id, l.hour, hourly_avg, traversal_avg, traversal_avg - hourly_avg AS gap,
       hourly_volume, traversal_volume
FROM l JOIN r ON l.link_id = r.link_id AND l.hour = r.hour
