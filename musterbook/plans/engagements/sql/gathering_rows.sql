-- Linked attendance, with the position and the typed name of each input row.
WITH mentions AS (
    SELECT *, <<clean_name: contact>> AS name FROM gatherings WHERE contact IS NOT NULL
)
SELECT file_id, row_no, contact, <<linked_person: name>>, 'appreciation_event' AS engagement_type,
    regexp_replace(event_name, '(?s)^.*?:[\t-\r\x{85}\pZ]*', '') AS engagement_desc
FROM mentions LEFT JOIN roster_build ON full_name = name
