SELECT * EXCLUDE (file_id, row_no, exported_at, stale_id) FROM edited_rows WHERE member_id != 'non-athlete'
UNION ALL BY NAME SELECT * FROM social_engagements
