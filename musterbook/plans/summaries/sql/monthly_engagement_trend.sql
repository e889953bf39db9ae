WITH dated AS (
    SELECT engagement_type, member_id, date_trunc('month', engagement_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY engagement_type, member_id) AS first_month
    FROM combined_engagements
    WHERE year(engagement_date) = 2025 AND member_id != 'non-athlete'
), grid AS (
    SELECT engagement_type, make_date(2025, unnest(range(1, 13)), 1) AS month_start
    FROM (SELECT DISTINCT engagement_type FROM dated)
)
SELECT engagement_type, month_start, count(member_id) AS engagements, count(DISTINCT member_id) AS active_members,
    count(DISTINCT member_id) FILTER (first_month = month_start) AS new_members,
    sum(count(member_id)) OVER (PARTITION BY engagement_type ORDER BY month_start)::BIGINT AS running_total
FROM grid LEFT JOIN dated USING (engagement_type, month_start)
GROUP BY engagement_type, month_start
