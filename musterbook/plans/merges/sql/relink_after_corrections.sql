SELECT file_id, row_no, member_id, old_name, full_name,
    old_name IN (SELECT full_name FROM roster_build) AS was_linked
FROM (SELECT *, <<standard_name: contact>> AS old_name FROM gathering_rows)
WHERE old_name != full_name
