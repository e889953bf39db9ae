-- The number in a text cell, or null.
CASE WHEN regexp_full_match(trim($cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN try_cast(trim($cell, ' ') AS DOUBLE) END
