-- The date in a month/day/year text whose year has two or four digits.
CASE WHEN regexp_full_match($cell, '\d\d?/\d\d?/(\d\d|\d{4})') AND NOT ends_with($cell, '/0000')
     THEN try_cast(right('20' || split_part($cell, '/', 3), 4)
                   || '-' || split_part($cell, '/', 1) || '-' || split_part($cell, '/', 2) AS DATE) END
