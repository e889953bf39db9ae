SELECT member_id, engagement_date,
    count(*) FILTER (source = 'grant') AS grant_rows,
    count(*) FILTER (source = 'newsletter') AS newsletter_rows,
    count(*) FILTER (source = 'press') AS press_rows,
    grant_rows > 0 AND count(*) FILTER (department ILIKE '%grant%') > 0 AS grant_in_tracker
FROM (SELECT *, 'grant' AS source FROM grant_engagements
      UNION ALL BY NAME SELECT *, 'newsletter' AS source FROM newsletter_engagements
      UNION ALL BY NAME SELECT *, 'press' AS source FROM press_engagements)
WHERE engagement_date IS NOT NULL AND member_id != 'non-athlete'
GROUP BY member_id, engagement_date
HAVING count(DISTINCT source) >= 2
