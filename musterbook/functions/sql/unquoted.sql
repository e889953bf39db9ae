-- Text without one leading and one trailing double quote.
regexp_replace(regexp_replace($cell, '^"', ''), '"$', '')
