SELECT id, sum(leaves)::BIGINT AS out_degree, sum(enters)::BIGINT AS in_degree,
       sum(leaves + enters)::BIGINT AS degree
FROM (
    SELECT src AS id, 1 AS leaves, 0 AS enters FROM friend_edges
    UNION ALL SELECT dst, 0, 1 FROM friend_edges
    UNION ALL SELECT numeric_id, 0, 0 FROM accounts
)
GROUP BY id
