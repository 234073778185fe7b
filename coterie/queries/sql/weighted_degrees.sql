SELECT id, sum(weight) AS degree
FROM (SELECT id, weight FROM chat_ends UNION ALL SELECT numeric_id, 0 FROM accounts)
GROUP BY id
