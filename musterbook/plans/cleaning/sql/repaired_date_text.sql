-- A date text with known misreadings and the wrong year put right.
replace(coalesce(<<rule_map: 'date_repair'>>[$cell::VARCHAR], $cell::VARCHAR), '2026', '2025')
