WITH cells AS (
    SELECT file_id, row_no,
        coalesce(flatten(list_transform(
            list_transform(string_split(member_s, ';'), lambda untrimmed: <<stripped: untrimmed>>),
            lambda piece: CASE WHEN contains(piece, ' & ')
                THEN list_transform(string_split(regexp_replace(piece, ' [^ ]*$', ''), ' & '),
                                    lambda given: given || regexp_extract(piece, ' [^ ]*$'))
                ELSE [piece] END)), [NULL]) AS people
    FROM press_placements
)
SELECT file_id, row_no, generate_subscripts(people, 1)::INTEGER AS name_no, unnest(people) AS raw_name
FROM cells
