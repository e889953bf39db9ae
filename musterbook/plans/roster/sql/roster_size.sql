SELECT count(DISTINCT member_id) AS member_count FROM roster_build
