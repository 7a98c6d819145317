-- Distinct link ids of the cohort list.
WITH ids AS (
    SELECT DISTINCT CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS BIGINT) AS link_id
    FROM cohort_lines
    WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
)
SELECT link_id FROM ids
