"""The member roster: prior- and current-year export cleaning, id assignment and year-over-year changes."""
