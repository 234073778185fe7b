SELECT 0 AS level, id, community, sum(sum(weight)) OVER (PARTITION BY community) AS community_total,
       sum(if(id = other, weight, 0)) AS self_weight, sum(if(id <> other, weight, 0)) AS degree
FROM chat_ends
GROUP BY id, community
