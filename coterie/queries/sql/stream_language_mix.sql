SELECT community, language, count(*) AS members,
       (sum(count(*)) OVER (PARTITION BY community))::BIGINT AS size,
       members * 100 // size AS percent
FROM team_accounts
GROUP BY community, language
