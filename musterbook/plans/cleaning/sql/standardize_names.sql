SELECT raw_name, <<standard_name: raw_name>> AS std_name
FROM (SELECT contact AS raw_name FROM gatherings UNION SELECT full_name FROM petitions)
WHERE raw_name IS NOT NULL
