WITH snapshots AS (
    SELECT coalesce(<<rule_map: 'username'>>[username], username) AS account, exported_at, file_id, row_no,
        <<number: followers>> AS follower_count, <<number: total_emv>> AS emv
    FROM social_accounts
)
SELECT account AS username, max(exported_at) AS exported_at,
    last(follower_count ORDER BY exported_at, file_id, row_no) AS followers,
    last(emv ORDER BY exported_at, file_id, row_no) AS total_emv,
    followers - first(follower_count ORDER BY exported_at, file_id, row_no) AS follower_change,
    count(*) AS snapshots
FROM snapshots
WHERE account != '' AND follower_count IS NOT NULL
GROUP BY account
