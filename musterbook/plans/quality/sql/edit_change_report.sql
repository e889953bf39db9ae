WITH counted AS (
    SELECT full_name, <<repaired_type: label>> AS engagement_type, engagement_desc,
        <<repaired_date: day>> AS engagement_date,
        count(*) FILTER (NOT edited) AS rows_before, count(*) FILTER (edited) AS rows_after
    FROM (SELECT full_name, engagement_type AS label, engagement_desc, engagement_date::VARCHAR AS day,
              false AS edited
          FROM combined_engagements
          UNION ALL
          SELECT <<clean_name: full_name>>, engagement_type, engagement_desc, engagement_date, true
          FROM edited_engagements)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'recounted' END AS change_kind,
    coalesce(full_name IN (SELECT full_name FROM roster_build), false) AS is_member
FROM counted
WHERE rows_before != rows_after
