SELECT file_id, row_no, username,
    <<number: followers>> AS followers,
    <<number: followers_gained>> AS followers_gained,
    <<number: number_of_posts_ft_you>> AS number_of_posts_ft_you,
    <<number: avg_total_engagements>> AS avg_total_engagements,
    <<number: avg_total_engagements_ft_you>> AS avg_total_engagements_ft_you,
    <<number: avg_est_reach>> AS avg_est_reach,
    <<number: avg_est_reach_ft_you>> AS avg_est_reach_ft_you,
    <<fraction: avg_eng_rate_of_all_posts>> AS avg_eng_rate_of_all_posts,
    <<fraction: avg_eng_rate_ft_you>> AS avg_eng_rate_ft_you,
    <<fraction: avg_effectiveness>> AS avg_effectiveness,
    <<fraction: avg_effectiveness_ft_you>> AS avg_effectiveness_ft_you,
    <<number: avg_emv>> AS avg_emv,
    <<number: total_emv>> AS total_emv
FROM social_accounts
