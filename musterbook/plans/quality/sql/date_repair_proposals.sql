SELECT date_text, count(*) AS row_count,
    try_cast('2025-' || CASE WHEN regexp_full_match(date_text, '0+-\d\d-\d\d') THEN right(date_text, 5)
                             WHEN regexp_full_match(date_text, '20\d\d-\d\d-25') THEN date_text[3:7] END AS DATE)
        AS proposed_date
FROM (SELECT engagement_date AS date_text, <<repaired_date: engagement_date>> AS day FROM edited_engagements)
WHERE date_text != '' AND year(day) IS DISTINCT FROM 2025
GROUP BY date_text
