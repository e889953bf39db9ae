WITH spellings AS (
    SELECT member_id, full_name AS spelling FROM roster_build
    UNION
    SELECT member_id, original
    FROM roster_build JOIN rules_in_effect ON kind = 'full_name' AND corrected = full_name
), cells AS MATERIALIZED (
    SELECT file_id, row_no, ' ' || <<standard_name: athlete_s>> || ' ' AS padded FROM newsletters
), found AS (
    SELECT file_id, row_no, member_id, left(padded, instr(padded, ' ' || spelling || ' ')) AS lead_up
    FROM cells JOIN spellings ON contains(padded, ' ' || spelling || ' ')
    WHERE contains(trim(spelling, ' '), ' ')
)
SELECT file_id, row_no, member_id, min(len(string_split(lead_up, ' ')) - 1)::INTEGER AS word_no
FROM found
GROUP BY ALL
