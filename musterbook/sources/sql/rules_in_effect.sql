-- For each kind and original, the first rule that has a target.
SELECT kind, original, corrected, rule_id
FROM manual_rules
WHERE corrected IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, original ORDER BY rule_id) = 1
