SELECT * EXCLUDE (contact) FROM gathering_rows
UNION ALL BY NAME SELECT * FROM newsletter_rows
