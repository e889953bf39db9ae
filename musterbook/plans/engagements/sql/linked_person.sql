-- The id and names of a mention that was left-joined to the roster, given its full name.
coalesce(roster_build.member_id, 'non-athlete') AS member_id, $cell AS full_name, <<name_parts: $cell>>
