SELECT community AS id, community, count(DISTINCT e.id) AS members,
       sum(if(community = candidate, weight, 0)) AS self_weight,
       sum(if(community <> candidate, weight, 0)) AS degree, sum(weight) AS community_total
FROM (
    FROM chat_ends
    UNION ALL SELECT numeric_id, NULL, 0, coalesce(team_id, numeric_id), NULL FROM team_members
) e
GROUP BY community
