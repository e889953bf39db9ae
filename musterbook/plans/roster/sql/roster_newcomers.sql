SELECT * FROM roster_build WHERE starts_with(member_id, 'x_')
