-- Text without Unicode white space at its ends.
regexp_replace($cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
