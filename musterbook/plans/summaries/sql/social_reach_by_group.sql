WITH latest AS (
    SELECT DISTINCT ON (member_id) member_group, file_id, row_no
    FROM athlete_accounts JOIN roster_build ON handle = username AND handle != ''
    ORDER BY exported_at DESC, file_id DESC, row_no DESC
)
SELECT member_group, count(*) AS members, sum(m.followers) AS followers, sum(number_of_posts_ft_you) AS posts,
    sum(m.total_emv) AS total_emv,
    sum(avg_eng_rate_of_all_posts * m.followers) FILTER (m.followers > 0)
        / sum(m.followers) FILTER (m.followers > 0 AND avg_eng_rate_of_all_posts IS NOT NULL)
        AS weighted_eng_rate
FROM latest JOIN social_metrics_typed m USING (file_id, row_no)
GROUP BY member_group
