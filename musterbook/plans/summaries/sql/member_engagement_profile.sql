WITH counts AS (
    SELECT r.member_id, r.member_group, r.investment_level, count(e.member_id) AS engagements,
        count(*) FILTER (engagement_type = 'appreciation_event') AS n_gathering,
        count(*) FILTER (starts_with(engagement_type, 'grant_')) AS n_grant,
        count(*) FILTER (starts_with(engagement_type, 'newsletters')) AS n_newsletter,
        count(*) FILTER (starts_with(engagement_type, 'petition')) AS n_petition,
        count(*) FILTER (engagement_type = 'pl_campaign') AS n_campaign,
        count(*) FILTER (engagement_type = 'pr_placement') AS n_press,
        count(*) FILTER (engagement_type = 'instagram_post') AS n_social,
        count(DISTINCT engagement_type) AS type_count,
        min(engagement_date) AS first_date, max(engagement_date) AS last_date
    FROM roster_build r LEFT JOIN engagement_final e ON e.member_id = r.member_id AND is_engagement
    GROUP BY ALL
)
SELECT * EXCLUDE (type_count, first_date, last_date),
    engagements - n_gathering - n_grant - n_newsletter - n_petition - n_campaign - n_press - n_social AS n_other,
    type_count, first_date, last_date
FROM counts
