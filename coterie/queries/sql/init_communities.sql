SELECT id, id AS community, sum(weight) AS community_total,
       sum(if(id = other, weight, 0)) AS self_weight, sum(if(id <> other, weight, 0)) AS degree
FROM (SELECT id, other, weight FROM chat_ends UNION ALL SELECT numeric_id, NULL, 0 FROM accounts)
GROUP BY id
