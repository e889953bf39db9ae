SELECT first_name || ' ' || last_name AS athlete_name
FROM roster_prior_clean ANTI JOIN roster_build USING (first_name, last_name)
