WITH present AS (
    SELECT DISTINCT file_id, row_no, member_id, engagement_date
    FROM newsletter_rows WHERE member_id != 'non-athlete'
)
SELECT a.member_id AS member_a, b.member_id AS member_b, count(*) AS shared_rows,
    max(a.engagement_date) AS last_date
FROM present a JOIN present b USING (file_id, row_no)
WHERE a.member_id < b.member_id
GROUP BY ALL
