SELECT p.member_group,
    row_number() OVER (
        PARTITION BY p.member_group ORDER BY engagements DESC, type_count DESC, member_id)::INTEGER AS place,
    member_id, full_name, engagements,
    engagements / sum(engagements) OVER (PARTITION BY p.member_group) AS group_share
FROM member_engagement_profile p JOIN roster_build USING (member_id)
WHERE engagements > 0
QUALIFY place <= 10
