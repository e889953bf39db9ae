WITH residents AS (
    SELECT member_id, coalesce(nullif(upper(trim(mailing_state, ' ')), ''), 'unknown') AS state_code,
        count(*) OVER (PARTITION BY state_code) AS state_members
    FROM roster_build
)
SELECT engagement_desc AS campaign, state_code,
    count(DISTINCT member_id) FILTER (engagement_type = 'pl_campaign') AS contacted,
    count(DISTINCT member_id) FILTER (engagement_type = 'petitions') AS signed,
    count(DISTINCT member_id) AS participants, participants / min(state_members) AS reach
FROM (SELECT * FROM campaign_engagements UNION ALL SELECT * FROM petition_engagements)
JOIN residents USING (member_id)
WHERE engagement_desc IS NOT NULL AND member_id != 'non-athlete'
GROUP BY campaign, state_code
