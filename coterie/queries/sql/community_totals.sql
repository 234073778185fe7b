SELECT community, sum(weight) AS community_total FROM chat_ends GROUP BY community
