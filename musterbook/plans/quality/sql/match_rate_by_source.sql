SELECT engagement_type, count(*) AS row_count,
    count(*) FILTER (member_id = 'non-athlete') AS unmatched_rows,
    count(DISTINCT member_id) FILTER (member_id != 'non-athlete') AS members,
    count(DISTINCT full_name) FILTER (member_id = 'non-athlete' AND full_name != '') AS unmatched_names,
    count(*) FILTER (member_id != 'non-athlete') / count(*) AS match_rate
FROM combined_engagements
GROUP BY engagement_type
