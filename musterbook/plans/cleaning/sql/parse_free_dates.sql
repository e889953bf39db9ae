WITH texts AS (
    SELECT raw_date, replace(<<stripped: raw_date>>, '//', '/') AS t
    FROM (SELECT start_end_date AS raw_date FROM newsletters
          UNION SELECT placement_date FROM press_placements
          UNION SELECT activity_date FROM form_responses)
    WHERE raw_date IS NOT NULL
), pieces AS (
    SELECT *,
        <<stripped: regexp_extract(t, '^[^-,]*')>> AS head,
        coalesce(list_filter(regexp_extract_all(t, '\d+'), lambda digits: length(digits) = 4)[-1],
                 nullif(regexp_extract(t, '\D\d\d?/\d\d?/(\d\d)$', 1), ''), '2025') AS later_year,
        CASE WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?,? \d{4}') THEN replace(t, ',', '')
             WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?') THEN t || ' 2025'
             WHEN regexp_full_match(t, '[A-Za-z]+ \d{4}') THEN replace(t, ' ', ' 1 ') END AS spelled_out
    FROM texts
), dates AS (
    SELECT raw_date, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_cast(t AS DATE)
        WHEN regexp_full_match(t, '\d+(\.0+)?')
            THEN CASE WHEN t::DOUBLE <= 2958465 THEN DATE '1899-12-30' + t::DOUBLE::INTEGER END
        WHEN regexp_full_match(head, '\d\d?/\d\d?') THEN <<month_day_year: head || '/' || later_year>>
        WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_cast(replace(t, '/', '-') AS DATE)
        WHEN contains(t, '/') THEN <<month_day_year: head>>
        ELSE try_strptime(spelled_out, ['%B %d %Y', '%b %d %Y'])::DATE
        END AS parsed
    FROM pieces
)
SELECT raw_date, CASE WHEN year(parsed) > 0 THEN parsed END AS parsed_date FROM dates
