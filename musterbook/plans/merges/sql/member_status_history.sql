WITH counted AS (
    SELECT DISTINCT ON (full_name, exported_at) *, [investment_level, member_group, member_status] AS traits
    FROM roster_current_clean ORDER BY file_id DESC, row_no DESC
), changes AS (
    SELECT *, traits IS DISTINCT FROM lag(traits) OVER (PARTITION BY full_name ORDER BY exported_at) AS changed
    FROM counted
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY full_name ORDER BY exported_at) AS version_no FROM changes
)
SELECT full_name, min(exported_at) AS valid_from,
    lead(min(exported_at)) OVER (PARTITION BY full_name ORDER BY version_no) AS valid_to,
    investment_level, member_group, member_status, count(*) AS sightings
FROM numbered
GROUP BY full_name, version_no, investment_level, member_group, member_status
