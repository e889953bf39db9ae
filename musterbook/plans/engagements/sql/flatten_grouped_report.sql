WITH filled AS (
    SELECT file_id, row_no,
        max(row_no) FILTER (full_name IS NOT NULL) OVER above AS block_row,
        last_value(<<clean_name: full_name>> IGNORE NULLS) OVER above AS signer,
        campaign_name, first_associated_date
    FROM petitions
    WINDOW above AS (PARTITION BY file_id ORDER BY row_no)
    QUALIFY row_no < min(row_no) FILTER (full_name = 'Total') OVER (PARTITION BY file_id)
)
SELECT * FROM filled WHERE signer != 'Subtotal' AND campaign_name IS NOT NULL
