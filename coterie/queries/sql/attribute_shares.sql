SELECT community, attribute, value, count(*) AS members,
       (sum(count(*)) OVER (PARTITION BY community, attribute))::BIGINT AS size,
       members * 100 // size AS percent
FROM (
    SELECT community, unnest(['language', 'mature', 'affiliate', 'dead_account']) AS attribute,
           unnest([language, mature::TEXT, affiliate::TEXT, dead_account::TEXT]) AS value
    FROM team_accounts
)
GROUP BY community, attribute, value
