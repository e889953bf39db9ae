WITH earlier AS (
    SELECT DISTINCT ON (full_name) full_name, member_group FROM roster_prior_clean ORDER BY file_id, row_no
), later AS (
    SELECT DISTINCT ON (full_name) full_name, member_group FROM roster_build ORDER BY member_id
)
SELECT CASE WHEN e.full_name IS NULL THEN 'joined' WHEN l.full_name IS NULL THEN 'left'
            WHEN e.member_group IS NOT DISTINCT FROM l.member_group THEN 'stayed' ELSE 'moved' END AS movement,
    e.member_group AS prior_group, l.member_group AS current_group, count(*) AS people
FROM earlier e FULL JOIN later l ON e.full_name = l.full_name
GROUP BY ALL
