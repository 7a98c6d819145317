-- Network membership and traffic of each cohort link.
WITH ids AS (
    SELECT DISTINCT CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS BIGINT) AS link_id
    FROM cohort_lines
    WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
),
known AS (SELECT DISTINCT link_id FROM road_links),
traffic AS (
    SELECT link_id, count(*) AS n_rows,
           count(DISTINCT CASE WHEN leave_time IS NOT NULL AND NOT isnan(leave_time)
                               THEN floor(leave_time / 300) END) AS n_windows
    FROM link_traversals
    WHERE link_id IN (SELECT link_id FROM ids)
    GROUP BY link_id
)
SELECT i.link_id, k.link_id IS NOT NULL AS in_network,
       coalesce(t.n_rows, 0) AS n_rows, coalesce(t.n_windows, 0) AS n_windows,
       CASE WHEN k.link_id IS NULL THEN 'missing' WHEN coalesce(t.n_windows, 0) = 0 THEN 'idle' ELSE 'ready' END AS status
FROM ids i LEFT JOIN known k ON i.link_id = k.link_id LEFT JOIN traffic t ON i.link_id = t.link_id
