WITH listed AS (
    SELECT unnest(coalesce(string_split(submitted, ','), [NULL])) AS piece
    FROM (SELECT DISTINCT ON (file_id) * FROM form_responses WHERE form_name = 'grant' ORDER BY row_no DESC)
), awarded AS (
    SELECT person_name, 'grant_empowerment' AS engagement_type, detail, parsed_date
    FROM form_responses LEFT JOIN parse_free_dates ON raw_date = activity_date
    WHERE form_name = 'grant' AND person_name IS NOT NULL
        AND coalesce(member_type, '') NOT IN ('Science', 'Creative')
    UNION ALL
    SELECT <<without_notes: piece>>, 'grant_rapid_response', NULL, NULL FROM listed
    UNION ALL
    SELECT person_name, 'grant_aaa', detail, NULL FROM form_responses WHERE form_name = 'direct_grant'
), mentions AS (
    SELECT *, <<clean_name: person_name>> AS name FROM awarded
)
SELECT <<linked_person: name>>, engagement_type, detail AS engagement_desc, parsed_date AS engagement_date
FROM mentions LEFT JOIN roster_build ON full_name = name
