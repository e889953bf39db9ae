SELECT full_name, count(*) AS mentions, count(DISTINCT engagement_type) AS type_count,
    min(engagement_date) AS first_date, max(engagement_date) AS last_date,
    full_name IN (SELECT full_name FROM roster_prior_clean) AS was_member
FROM combined_engagements
WHERE member_id = 'non-athlete' AND full_name != ''
GROUP BY full_name
