SELECT signer, f.campaign_name, min(exported_at) AS first_seen, max(exported_at) AS last_seen,
    count(*) AS times_seen, count(DISTINCT file_id) AS file_count
FROM flatten_grouped_report f JOIN petitions USING (file_id, row_no)
GROUP BY ALL
