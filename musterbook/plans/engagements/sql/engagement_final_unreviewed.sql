WITH active AS (
    SELECT * FROM combined_engagements WHERE member_id != 'non-athlete'
    UNION ALL BY NAME SELECT * FROM social_engagements
)
<<final_shape: SELECT *, true AS is_engagement FROM active
    UNION ALL BY NAME
    SELECT *, false AS is_engagement FROM roster_build ANTI JOIN active USING (member_id)>>
