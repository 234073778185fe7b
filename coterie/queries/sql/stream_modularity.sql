SELECT community, sum(if(community = candidate, weight, 0)) / 2 AS inner_weight,
       sum(weight) AS community_total,
       2 * inner_weight / sum(sum(weight)) OVER ()
           - (community_total / sum(sum(weight)) OVER ()) ** 2 AS q
FROM chat_ends
GROUP BY community
