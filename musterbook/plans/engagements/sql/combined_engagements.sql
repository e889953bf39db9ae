SELECT * FROM gathering_engagements
UNION ALL BY NAME SELECT * FROM grant_engagements
UNION ALL BY NAME SELECT * FROM newsletter_engagements
UNION ALL BY NAME SELECT * FROM petition_engagements
UNION ALL BY NAME SELECT * FROM campaign_engagements
UNION ALL BY NAME SELECT * FROM press_engagements
