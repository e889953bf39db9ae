WITH named AS (
    SELECT file_id, row_no, member_group, <<clean_name: concat_ws(' ', first_name, last_name)>> AS full_name,
        row_number() OVER (PARTITION BY file_id ORDER BY row_no DESC) AS from_end
    FROM roster_current
)
SELECT file_id, row_no, full_name,
    CASE WHEN from_end <= 5 THEN 'trailer' WHEN full_name = '' THEN 'no_name'
         WHEN first_name = 'Tk' THEN 'placeholder'
         WHEN regexp_matches(member_group, 'Creative|Science') THEN 'not_an_athlete' ELSE 'no_group' END AS reason
FROM (SELECT *, <<name_parts: full_name>> FROM named) ANTI JOIN roster_current_clean USING (file_id, row_no)
