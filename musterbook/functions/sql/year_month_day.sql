-- The date in a year-month-day text.
CASE WHEN regexp_full_match($cell, '\d{4}-\d\d?-\d\d?') AND NOT starts_with($cell, '0000')
     THEN try_cast($cell AS DATE) END
