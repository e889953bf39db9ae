WITH sourced AS (
    SELECT member_id, <<repaired_type: engagement_type>> AS label, engagement_desc,
        <<repaired_date: engagement_date>> AS day, max(status) AS status, max(department) AS department
    FROM combined_engagements WHERE member_id != 'non-athlete'
    GROUP BY 1, 2, 3, 4
), versions AS (
    SELECT *, false AS edited FROM sourced
    UNION ALL BY NAME
    SELECT member_id, <<repaired_type: engagement_type>> AS label, engagement_desc,
        <<repaired_date: engagement_date>> AS day, status, department, true AS edited,
        exported_at, file_id, row_no
    FROM edited_rows WHERE member_id != 'non-athlete'
)
SELECT member_id, label AS engagement_type, engagement_desc, day AS engagement_date, status, department,
    CASE WHEN NOT edited THEN 'source' WHEN bool_and(edited) OVER engagement THEN 'added'
         ELSE 'reviewed' END AS origin
FROM versions
WINDOW engagement AS (PARTITION BY member_id, label, engagement_desc, day)
QUALIFY row_number() OVER (engagement ORDER BY edited DESC, exported_at DESC, file_id DESC, row_no DESC) = 1
