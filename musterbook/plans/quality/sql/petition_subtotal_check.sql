WITH marked AS (
    SELECT file_id, row_no, <<clean_name: full_name>> = 'Subtotal' AS is_subtotal,
        CASE WHEN regexp_full_match(p.campaign_name, '\d{1,18}(\.0)?')
             THEN split_part(p.campaign_name, '.', 1)::BIGINT END AS stated,
        min(row_no) FILTER (full_name = 'Total') OVER (PARTITION BY file_id) AS total_row,
        count(signer) OVER (PARTITION BY file_id ORDER BY row_no) AS signatures_so_far
    FROM petitions p LEFT JOIN flatten_grouped_report USING (file_id, row_no)
), subtotal_rows AS (
    SELECT file_id, row_no, stated IS DISTINCT FROM
        signatures_so_far - lag(signatures_so_far, 1, 0) OVER (PARTITION BY file_id ORDER BY row_no) AS is_wrong
    FROM marked
    WHERE is_subtotal AND row_no < total_row
)
SELECT file_id, min(total_row) IS NOT NULL AS has_total, max(signatures_so_far) AS signature_rows,
    min(stated) FILTER (row_no = total_row) AS stated_total,
    count(is_wrong) AS subtotals, count(*) FILTER (is_wrong) AS wrong_subtotals
FROM marked LEFT JOIN subtotal_rows USING (file_id, row_no)
GROUP BY file_id
