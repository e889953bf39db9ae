SELECT file_id, row_no, e.member_id,
    coalesce(e.full_name, r.full_name) AS full_name,
    coalesce(e.first_name, r.first_name) AS first_name,
    coalesce(e.last_name, r.last_name) AS last_name,
    investment_level, member_group, member_status, member_since, mailing_zip, mailing_state,
    (e.full_name IS NULL AND r.full_name IS NOT NULL)::INTEGER
        + (e.first_name IS NULL AND r.first_name IS NOT NULL)::INTEGER
        + (e.last_name IS NULL AND r.last_name IS NOT NULL)::INTEGER AS filled_count
FROM edited_engagements e LEFT JOIN roster_build r ON r.member_id = e.member_id
