SELECT name AS full_name, day AS engagement_date,
    count(*) FILTER (NOT tracked) AS log_rows, count(*) FILTER (tracked) AS tracker_rows,
    CASE 0 WHEN tracker_rows THEN 'log' WHEN log_rows THEN 'tracker' ELSE 'both' END AS known_to,
    CASE known_to WHEN 'both' THEN log_rows * tracker_rows ELSE log_rows + tracker_rows END AS engagement_rows
FROM recorded_appearances
WHERE format = 'op-ed'
GROUP BY name, day
