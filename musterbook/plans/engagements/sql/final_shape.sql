-- The final table, given a query for its appended rows.
SELECT e.member_id, e.full_name, e.first_name, e.last_name, r.investment_level, r.member_group, is_engagement,
    <<repaired_type: engagement_type>> AS engagement_type, engagement_desc,
    <<repaired_date: engagement_date>> AS engagement_date, status, department, quarter_label,
    insta_username, insta_followers, insta_followers_gained, insta_number_of_posts_ft_org,
    insta_avg_total_engagements, insta_avg_total_engagements_ft_org,
    insta_avg_est_reach, insta_avg_est_reach_ft_org,
    <<fraction: insta_avg_eng_rate_of_all_posts>> AS insta_avg_eng_rate_of_all_posts,
    <<fraction: insta_avg_eng_rate_ft_org>> AS insta_avg_eng_rate_ft_org,
    <<fraction: insta_avg_effectiveness>> AS insta_avg_effectiveness,
    <<fraction: insta_avg_effectiveness_ft_org>> AS insta_avg_effectiveness_ft_org,
    insta_avg_emv, insta_total_emv, NULL::VARCHAR AS engagement_title,
    r.member_status, r.member_since, r.mailing_zip, r.mailing_state
FROM $cell e JOIN roster_build r ON r.member_id = e.member_id
WHERE e.member_id != 'non-athlete'
