SELECT degree, count(*) AS vertices,
       (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS at_least,
       at_least / sum(count(*)) OVER () AS share_at_least
FROM (
    SELECT count(other) AS degree
    FROM (FROM neighbors UNION ALL SELECT numeric_id, NULL FROM accounts)
    GROUP BY id
)
GROUP BY degree
