SELECT community, language, count(*) AS members FROM team_accounts GROUP BY ALL
