SELECT community AS src, candidate AS dst, sum(weight) AS weight
FROM chat_ends
WHERE community < candidate
GROUP BY ALL
