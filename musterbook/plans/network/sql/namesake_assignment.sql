WITH grouped AS (
    SELECT member_id, full_name, count(*) OVER (PARTITION BY full_name) > 1 AS namesakes,
        (SELECT nullif(p.member_group, '') FROM roster_prior_clean p
            WHERE p.member_id = r.member_id ORDER BY file_id, row_no LIMIT 1) AS sport
    FROM roster_build r
), members AS (
    SELECT *, (SELECT nullif(upper(trim(c.mailing_state, ' ')), '') FROM roster_current_clean c
        WHERE c.full_name = g.full_name AND c.member_group = g.sport ORDER BY file_id, row_no LIMIT 1) AS state
    FROM grouped g
), present AS (
    SELECT m.*, engagement_type, engagement_desc, engagement_date, count(*) AS mentions
    FROM combined_engagements e JOIN members m ON m.member_id = e.member_id AND m.full_name = e.full_name
    GROUP BY ALL
), guests AS (
    SELECT * FROM edited_engagements WHERE engagement_type LIKE 'newsletters%' OR engagement_type LIKE 'appreciation%'
), acquainted AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM guests a JOIN guests b
        ON a.engagement_desc = b.engagement_desc AND a.engagement_date IS NOT DISTINCT FROM b.engagement_date
), scored AS (
    SELECT c.full_name, c.engagement_type, c.engagement_desc, c.engagement_date, c.mentions, c.member_id,
        count(one) AS met, count(*) FILTER (o.state = c.state) AS same_state,
        count(*) FILTER (o.sport = c.sport) AS same_group
    FROM (SELECT * FROM present WHERE namesakes) c
    LEFT JOIN (SELECT * FROM present WHERE NOT namesakes AND member_id != 'non-athlete') o
        ON o.engagement_type = c.engagement_type AND o.engagement_desc IS NOT DISTINCT FROM c.engagement_desc
        AND o.engagement_date IS NOT DISTINCT FROM c.engagement_date
    LEFT JOIN acquainted ON one = c.member_id AND other = o.member_id
    GROUP BY ALL
)
SELECT *, count(*) OVER (
    PARTITION BY full_name, engagement_type, engagement_desc, engagement_date, met, same_state, same_group) > 1 AS tied
FROM scored
QUALIFY row_number() OVER (PARTITION BY full_name, engagement_type, engagement_desc, engagement_date
    ORDER BY met DESC, same_state DESC, same_group DESC, member_id) = 1
