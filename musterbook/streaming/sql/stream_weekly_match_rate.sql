SELECT date_trunc('week', exported_at)::DATE AS week_start, count(*) AS row_count,
    count(*) FILTER (coalesce(name, '') = '') AS nameless_rows,
    count(*) FILTER (name != '' AND name IN (SELECT full_name FROM roster_build)) AS linked_rows,
    linked_rows / nullif(row_count - nameless_rows, 0) AS match_rate
FROM (SELECT exported_at, <<clean_name: contact>> AS name FROM gatherings)
GROUP BY week_start
