WITH no_at AS (
    SELECT file_id, row_no, regexp_replace(lower(instagram), '^@', '') AS h FROM roster_prior
), no_host AS (
    SELECT * REPLACE (regexp_replace(h, '^(https?://)?(www\.)?photos\.example/', '') AS h) FROM no_at
), no_query AS (
    SELECT * REPLACE (regexp_replace(h, '(?s)\?.*', '') AS h) FROM no_host
), no_ends AS (
    SELECT * REPLACE (regexp_replace(regexp_replace(h, '^www\.', ''), '/$', '') AS h) FROM no_query
), first_entry AS (
    SELECT * REPLACE (<<stripped: regexp_extract(h, '^[^,]*')>> AS h) FROM no_ends
)
SELECT file_id, row_no, coalesce(<<rule_map: 'handle'>>[h], h) AS handle FROM first_entry
