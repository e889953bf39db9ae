WITH mentions AS (
    SELECT coalesce(p.name, o.name) AS name, coalesce(p.format, o.format) AS format,
        coalesce(p.day, o.day) AS day, p.status
    FROM (SELECT * FROM recorded_appearances WHERE NOT tracked) p
    FULL JOIN (SELECT * FROM recorded_appearances WHERE tracked) o
        ON p.name IS NOT DISTINCT FROM o.name AND p.day IS NOT DISTINCT FROM o.day AND p.format = o.format
    UNION ALL
    SELECT full_name, placement_format, NULL, NULL FROM campaign_press_rows
)
SELECT <<linked_person: name>>, 'pr_placement' AS engagement_type, format AS engagement_desc,
    day AS engagement_date, status, 'Q' || quarter(day) AS quarter_label
FROM mentions LEFT JOIN roster_build ON full_name = name
