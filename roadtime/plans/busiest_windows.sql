-- The 100 link windows (300 seconds) with the most rows.
WITH c AS (
    SELECT link_id, CAST(floor(leave_time / 300) AS BIGINT) AS wi, count(*) AS n_rows
    FROM link_traversals
    WHERE leave_time IS NOT NULL AND NOT isnan(leave_time)
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, link_id, wi) AS INTEGER) AS rank,
       link_id, make_timestamp(wi * 300000000) AS window_start, n_rows
FROM c
ORDER BY n_rows DESC, link_id, wi
LIMIT 100
