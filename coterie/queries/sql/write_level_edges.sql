SELECT 0 AS level, least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, sum(weight) AS weight
FROM chat_edges e
GROUP BY 2, 3
