-- The hand-edited list linked by name, non-members included, with each row's origin and old id.
WITH mentions AS (
    SELECT * EXCLUDE (full_name), <<clean_name: full_name>> AS name FROM edited_engagements
)
SELECT file_id, row_no, exported_at, mentions.member_id AS stale_id, <<linked_person: name>>,
    engagement_type, engagement_desc, engagement_date, status, department, quarter_label
FROM mentions LEFT JOIN roster_build ON full_name = name
