SELECT id, candidate, sum(weight) AS link_weight, candidate_total
FROM chat_ends
JOIN (
    SELECT community AS candidate, sum(weight) AS candidate_total FROM chat_ends GROUP BY community
) USING (candidate)
WHERE id <> other
GROUP BY ALL
