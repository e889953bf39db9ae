SELECT ['group_level', 'group', 'level', 'all'][grouping(member_group, investment_level) + 1] AS breakdown,
    member_group, investment_level, count(*) AS members, count(*) FILTER (p.engagements > 0) AS active_members,
    sum(p.engagements)::BIGINT AS engagements, active_members / members AS participation,
    avg(p.engagements) AS mean_engagements, median(p.engagements) AS median_engagements
FROM member_engagement_profile p
GROUP BY CUBE (member_group, investment_level)
HAVING members > 0
