-- The social export's rows that are tagged as an athlete's, with usernames fixed.
SELECT * REPLACE (coalesce(<<rule_map: 'username'>>[username], username) AS username)
FROM social_accounts
WHERE <<unquoted: relationship_tags>> = 'Athlete'
