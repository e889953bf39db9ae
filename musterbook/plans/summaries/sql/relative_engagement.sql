WITH typed AS (
    SELECT * FROM engagement_final WHERE is_engagement AND engagement_type IS NOT NULL
), grid AS (
    SELECT *, (SELECT count(*) FROM typed e
               WHERE e.engagement_type = t.engagement_type
                   AND e.member_group IS NOT DISTINCT FROM g.member_group) AS engagements
    FROM (SELECT member_group, count(*) AS members FROM roster_build GROUP BY ALL) g,
         (SELECT engagement_type, count(*) AS overall FROM typed GROUP BY ALL) t
)
SELECT member_group, engagement_type, members, engagements, engagements / members AS per_member,
    per_member / (overall / (SELECT count(*) FROM roster_build)) - 1 AS relative_diff
FROM grid
