SELECT community, sum(inside) AS self_weight
FROM (
    SELECT community, if(community = candidate, weight, 0) AS inside FROM chat_ends
    UNION ALL SELECT coalesce(team_id, numeric_id), 0 FROM team_members
)
GROUP BY community
