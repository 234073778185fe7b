SELECT id, community, candidate AS best, score / m AS gain
FROM friend_gains
WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score DESC, candidate DESC) = 1
