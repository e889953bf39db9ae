WITH pairs AS (
    SELECT stale_id, member_id, count(*) AS row_count,
        CASE member_id WHEN 'non-athlete' THEN 'lost' WHEN stale_id THEN 'same' ELSE 'changed' END AS verdict
    FROM edited_rows
    WHERE stale_id NOT IN ('', 'non-athlete')
    GROUP BY stale_id, member_id
)
SELECT *, verdict != 'lost'
    AND row_number() OVER (PARTITION BY stale_id ORDER BY verdict = 'lost', row_count DESC, member_id) = 1
    AS is_best
FROM pairs
