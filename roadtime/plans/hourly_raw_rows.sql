-- The hourly statistics as stored.
SELECT link, hour, length, freespeed, capacity, stat, volume, traveltime FROM hourly_link_stats
