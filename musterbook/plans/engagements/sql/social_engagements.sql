WITH holders AS (
    SELECT member_id, <<clean_name: full_name>> AS name, handle FROM roster_build WHERE handle != ''
)
SELECT member_id, name AS full_name, <<name_parts: name>>,
    username AS insta_username,
    followers AS insta_followers,
    followers_gained AS insta_followers_gained,
    number_of_posts_ft_you AS insta_number_of_posts_ft_org,
    avg_total_engagements AS insta_avg_total_engagements,
    avg_total_engagements_ft_you AS insta_avg_total_engagements_ft_org,
    avg_est_reach AS insta_avg_est_reach,
    avg_est_reach_ft_you AS insta_avg_est_reach_ft_org,
    avg_eng_rate_of_all_posts AS insta_avg_eng_rate_of_all_posts,
    avg_eng_rate_ft_you AS insta_avg_eng_rate_ft_org,
    avg_effectiveness AS insta_avg_effectiveness,
    avg_effectiveness_ft_you AS insta_avg_effectiveness_ft_org,
    avg_emv AS insta_avg_emv,
    total_emv AS insta_total_emv,
    'instagram_post' AS engagement_type
FROM athlete_accounts LEFT JOIN holders ON handle = username
