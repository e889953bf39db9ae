WITH kept AS (
    SELECT DISTINCT ON (member_id) member_id, full_name, member_group
    FROM roster_prior_clean WHERE trim(member_id, ' ') != '' ORDER BY file_id, row_no
)
SELECT member_id, coalesce(r.full_name, k.full_name) AS full_name,
    CASE WHEN r.member_id IS NULL THEN k.member_group ELSE r.member_group END AS member_group,
    k.member_group AS previous_group,
    CASE WHEN k.member_id IS NULL THEN 'inserted' WHEN r.member_id IS NULL THEN 'retired'
         WHEN r.full_name != k.full_name OR r.member_group IS DISTINCT FROM k.member_group THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM kept k FULL JOIN roster_build r USING (member_id)
