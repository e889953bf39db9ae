-- Text without its remarks in parentheses.
regexp_replace($cell, '[\t-\r\x{85}\pZ]*\([^)]*\)', '', 'g')
