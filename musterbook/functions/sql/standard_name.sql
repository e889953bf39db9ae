-- A typed name in standard spelling.
array_to_string(list_transform(
    regexp_extract_all(
        lower(replace(trim(regexp_replace(
            regexp_replace(<<stripped: $cell>>, '(?i)^(mr|mrs|ms|miss|mx|dr)\.?[\t-\r\x{85}\pZ]+', ''),
            '[^\pL'']+', ' ', 'g')), 'İ', 'i' || chr(775))),
        '[\pL\x{307}]+|\PL+'),
    lambda run: CASE WHEN run[1] BETWEEN 'a' AND 'z' THEN upper(run[1]) || run[2:] ELSE run END), '')
