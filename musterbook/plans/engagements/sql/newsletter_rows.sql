-- Linked participants of tracked activities, with the position of each input row.
WITH pieces AS (
    SELECT *, unnest(coalesce(string_split(athlete_s, ','), [NULL])) AS piece
    FROM newsletters ANTI JOIN manual_rules ON kind = 'cancelled_campaign' AND original = campaign_name
    WHERE coalesce(status, '') NOT IN ('Cancelled', 'Canceled')
), no_notes AS (
    SELECT * REPLACE (<<without_notes: <<stripped: piece>> >> AS piece) FROM pieces
), no_roles AS (
    SELECT * REPLACE (coalesce(<<rule_map: 'newsletter_name'>>[piece], piece) AS piece) FROM no_notes
), no_titles AS (
    SELECT * REPLACE (regexp_replace(piece, '(^|[^\pL\p{Nd}_])(Dr\.[\t-\r\x{85}\pZ]*)+', '\1', 'g') AS piece)
    FROM no_roles
), mentions AS (
    SELECT *, <<clean_name: piece>> AS name FROM no_titles
)
SELECT file_id, row_no, <<linked_person: name>>, 'newsletters_engagement' AS engagement_type,
    campaign_name AS engagement_desc, parsed_date AS engagement_date, status, department
FROM mentions
LEFT JOIN parse_free_dates ON raw_date = start_end_date
LEFT JOIN roster_build ON full_name = name
