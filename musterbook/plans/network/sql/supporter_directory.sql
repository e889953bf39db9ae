-- Close names have a text in common once each may lose a character; the edit itself is then checked.
WITH RECURSIVE spelled AS (
    SELECT *, lower(full_name) AS text FROM unmatched_name_worklist
), shortened AS (
    SELECT full_name, mentions, text, unnest([text[:i - 1] || text[i + 1:] FOR i IN range(1, length(text) + 2)]) AS rest
    FROM spelled
), pointers AS (
    SELECT a.full_name, first(b.full_name ORDER BY b.mentions DESC, b.full_name) AS points_to
    FROM shortened a JOIN shortened b USING (rest)
    WHERE length(a.text) != length(b.text) OR list_bool_or([
        b.text IN (
            a.text[:i - 1] || b.text[i] || a.text[i + 1:],
            a.text[:i - 1] || a.text[i + 1] || a.text[i] || a.text[i + 2:]
        )
        FOR i IN range(1, length(a.text) + 1)
    ])
    GROUP BY a.full_name
), followed AS (
    SELECT full_name, points_to AS reached FROM pointers
    UNION
    SELECT followed.full_name, points_to FROM followed JOIN pointers ON pointers.full_name = reached
)
SELECT full_name, mentions, reached AS supporter_name, count(*) OVER supporter AS spellings,
    (sum(mentions) OVER supporter)::BIGINT AS supporter_mentions,
    min(first_date) OVER supporter AS first_date, max(last_date) OVER supporter AS last_date
FROM spelled JOIN followed USING (full_name)
WHERE reached IN (SELECT full_name FROM pointers WHERE points_to = full_name)
WINDOW supporter AS (PARTITION BY reached)
