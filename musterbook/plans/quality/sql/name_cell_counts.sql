-- How many name cells have each standard spelling.
SELECT <<standard_name: typed>> AS std_name, count(*) AS cells
FROM (SELECT contact AS typed FROM gatherings
      UNION ALL SELECT full_name FROM petitions
      UNION ALL SELECT full_name FROM edited_engagements)
GROUP BY ALL
