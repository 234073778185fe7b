SELECT community, language, members, s * l / n AS expected, members / expected AS lift,
       if(l = n OR s = n, NULL,
          (members - expected) / sqrt(expected * (1 - l / n) * (n - s) / (n - 1))) AS z_score
FROM (
    SELECT community, language, count(*) AS members,
           sum(count(*)) OVER (PARTITION BY community) AS s,
           sum(count(*)) OVER (PARTITION BY language) AS l, sum(count(*)) OVER () AS n
    FROM team_accounts
    WHERE language <> ''
    GROUP BY community, language
)
