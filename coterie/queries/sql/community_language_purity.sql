SELECT community, sum(n)::BIGINT AS speakers, count(*) AS languages,
       first(language ORDER BY n DESC, language) AS top_language, max(share) AS top_share,
       sum(-share * log2(share)) AS entropy
FROM (
    SELECT community, language, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
    FROM team_accounts
    WHERE language <> ''
    GROUP BY community, language
)
GROUP BY community
