SELECT * EXCLUDE (file_id, row_no) FROM newsletter_rows
