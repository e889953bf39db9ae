WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY member_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT member_id, engagement_date AS day FROM engagement_final WHERE year(day) = 2025)
)
SELECT member_id, count(day) AS active_days, max(gap)::INTEGER AS longest_gap,
    count(day) FILTER (gap IS NULL OR gap > 30) AS spells, (DATE '2025-12-31' - max(day))::INTEGER AS days_quiet
FROM roster_build LEFT JOIN gaps USING (member_id)
GROUP BY member_id
