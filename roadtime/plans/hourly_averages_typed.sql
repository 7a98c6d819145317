-- Hourly average rows, typed.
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
)
SELECT * FROM typed
