WITH cells AS (
    SELECT 'newsletters' AS source_table, file_id, exported_at, start_end_date AS raw_date FROM newsletters
    UNION ALL SELECT 'press_placements', file_id, exported_at, placement_date FROM press_placements
    UNION ALL SELECT 'form_responses', file_id, exported_at, activity_date FROM form_responses
)
SELECT source_table, file_id, count(*) AS row_count,
    count(*) FILTER (coalesce(<<stripped: raw_date>>, '') = '') AS missing,
    count(*) FILTER (<<stripped: raw_date>> != '' AND parsed_date IS NULL) AS unreadable,
    count(*) FILTER (year(parsed_date) != 2025) AS outside_year,
    count(*) FILTER (parsed_date > exported_at::DATE) AS after_export,
    min(parsed_date) AS earliest, max(parsed_date) AS latest
FROM cells LEFT JOIN parse_free_dates USING (raw_date)
GROUP BY source_table, file_id
