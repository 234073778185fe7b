SELECT community, size, rank() OVER by_size AS size_rank,
       sum(size) OVER by_size / sum(size) OVER () AS cumulative_share
FROM (SELECT community, count(*) AS size FROM team_accounts GROUP BY community)
WINDOW by_size AS (ORDER BY size DESC)
