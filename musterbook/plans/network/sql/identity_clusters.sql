WITH RECURSIVE records AS (
    SELECT [file_id, row_no] AS record, full_name, member_id, handle
    FROM roster_prior_clean JOIN normalize_handles USING (file_id, row_no)
), clues AS (
    SELECT record, 'name ' || full_name AS clue FROM records
    UNION ALL SELECT record, 'id ' || member_id FROM records WHERE trim(member_id, ' ') != ''
    UNION ALL SELECT record, 'handle ' || handle FROM records WHERE regexp_full_match(handle, '[a-z0-9._]+')
), reachable(record, other) AS (
    SELECT record, record FROM records
    UNION
    SELECT r.record, b.record FROM reachable r JOIN clues a ON a.record = r.other JOIN clues b USING (clue)
), clustered AS (
    SELECT record, min(other) AS head FROM reachable GROUP BY record
)
SELECT record[1] AS file_id, record[2] AS row_no, head[1] AS cluster_file_id, head[2] AS cluster_row_no,
    count(*) OVER (PARTITION BY head) AS cluster_size,
    count(DISTINCT full_name) OVER (PARTITION BY head) AS name_count
FROM clustered JOIN records USING (record)
