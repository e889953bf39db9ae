WITH candidates AS (
    SELECT 0 AS part, c.*, p.member_id, p.file_id AS prior_file, p.row_no AS prior_row,
        coalesce(<<rule_map: 'handle_override'>>[c.full_name], h.handle) AS handle
    FROM roster_current_clean c
    LEFT JOIN roster_prior_clean p ON p.full_name = c.full_name
    LEFT JOIN normalize_handles h ON h.file_id = p.file_id AND h.row_no = p.row_no
    UNION ALL BY NAME
    SELECT 1 AS part, rule_id, original AS full_name, <<name_parts: original>>, member_traits.*
    FROM manual_rules WHERE kind = 'extra_member'
), with_ids AS (
    SELECT * REPLACE (CASE WHEN trim(member_id, ' ') != '' THEN member_id
                           ELSE 'x_' || left(sha256(full_name), 16) END AS member_id)
    FROM candidates
)
SELECT member_id, full_name, first_name, last_name, investment_level, member_group, member_status,
    member_since, mailing_zip, mailing_state, handle
FROM with_ids
QUALIFY row_number() OVER (
    PARTITION BY member_id ORDER BY part, file_id, row_no, prior_file, prior_row, rule_id) = 1
