-- The rows of the press log and of the op-ed tracker, one per person, with clean names and dates.
SELECT <<clean_name: raw_name>> AS name, placement_format AS format, status, false AS tracked,
    CASE WHEN <<stripped: placement_date>> = 'Late 2025' THEN DATE '2025-12-01' ELSE parsed_date END AS day
FROM split_press_names
JOIN press_placements USING (file_id, row_no)
JOIN parse_free_dates ON raw_date = placement_date
UNION ALL
SELECT <<clean_name: person_name>>, 'op-ed', NULL, true, parsed_date
FROM form_responses LEFT JOIN parse_free_dates ON raw_date = activity_date
WHERE form_name = 'oped' AND member_type = 'Athlete'
