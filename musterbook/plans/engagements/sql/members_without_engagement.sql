SELECT *, false AS is_engagement FROM roster_build ANTI JOIN edited_relink USING (member_id)
