-- A percentage in a text cell as a fraction, or null.
(<<number: regexp_replace($cell, '%', '')>>) / 100
