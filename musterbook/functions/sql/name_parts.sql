-- The first and last name in a full name, as two columns.
trim(regexp_replace(trim($cell, ' '), ' [^ ]+$', ''), ' ') AS first_name,
nullif(regexp_extract(trim($cell, ' '), '[^ ]+$'), '') AS last_name
