WITH unclaimed AS (
    SELECT username, count(*) AS snapshots, max(<<number: followers>>) AS most_followers
    FROM athlete_accounts ANTI JOIN roster_build ON handle = username
    WHERE username != ''
    GROUP BY username
)
SELECT unclaimed.*, count(member_id) AS candidates,
    CASE WHEN count(DISTINCT full_name) = 1 THEN min(full_name) END AS member_name
FROM unclaimed LEFT JOIN roster_build
    ON lower(regexp_replace(username, '\PL', '', 'g')) = nullif(lower(regexp_replace(full_name, '\PL', '', 'g')), '')
GROUP BY ALL
