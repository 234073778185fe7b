SELECT id, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree
FROM (SELECT src AS id, 1 AS leaves FROM chat_edges UNION ALL SELECT dst, 0 FROM chat_edges)
GROUP BY id
