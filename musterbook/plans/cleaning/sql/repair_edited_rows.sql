WITH repaired AS (
    SELECT file_id, row_no, <<repaired_type: engagement_type>> AS engagement_type, engagement_date AS typed,
        <<repaired_date_text: engagement_date>> AS fixed, <<repaired_date: engagement_date>> AS parsed
    FROM edited_engagements
)
SELECT file_id, row_no, engagement_type, parsed AS engagement_date,
    CASE WHEN coalesce(typed, '') = '' THEN 'missing' WHEN parsed IS NULL THEN 'unreadable'
         WHEN fixed != typed THEN 'repaired' ELSE 'kept' END AS date_outcome
FROM repaired
