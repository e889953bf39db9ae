SELECT 'roster_build' AS output_name, count(*) AS row_count,
    count(DISTINCT nullif(member_id, 'non-athlete')) AS member_count
FROM roster_build
UNION ALL
SELECT 'roster_newcomers', count(*), count(DISTINCT member_id) FROM roster_newcomers
UNION ALL
SELECT 'roster_departed', count(*), NULL FROM roster_departed
UNION ALL
SELECT 'combined_engagements', count(*), count(DISTINCT nullif(member_id, 'non-athlete'))
FROM combined_engagements
UNION ALL
SELECT 'engagement_final', count(*), count(DISTINCT member_id) FROM engagement_final
