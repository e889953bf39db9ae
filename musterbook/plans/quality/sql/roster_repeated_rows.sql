WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY file_id, row_no)::INTEGER AS occurrence
    FROM roster_current_clean
)
SELECT r.file_id, r.row_no, r.full_name, r.occurrence, f.file_id AS first_file_id, f.row_no AS first_row_no,
    concat_ws(',',
        CASE WHEN r.investment_level IS DISTINCT FROM f.investment_level THEN 'investment_level' END,
        CASE WHEN r.member_group IS DISTINCT FROM f.member_group THEN 'member_group' END,
        CASE WHEN r.member_status IS DISTINCT FROM f.member_status THEN 'member_status' END,
        CASE WHEN r.member_since IS DISTINCT FROM f.member_since THEN 'member_since' END,
        CASE WHEN r.mailing_zip IS DISTINCT FROM f.mailing_zip THEN 'mailing_zip' END,
        CASE WHEN r.mailing_state IS DISTINCT FROM f.mailing_state THEN 'mailing_state' END) AS differs_in
FROM numbered r JOIN numbered f ON f.full_name = r.full_name AND f.occurrence = 1
WHERE r.occurrence > 1
