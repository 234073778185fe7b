WITH ties AS (
    SELECT id, community, candidate, count(DISTINCT other) AS n,
           n / sum(n) OVER (PARTITION BY id) AS share
    FROM friend_ends
    WHERE id <> other
    GROUP BY id, community, candidate
)
SELECT *, (inner_neighbors - avg(inner_neighbors) OVER peers)
              / nullif(stddev_pop(inner_neighbors) OVER peers, 0) AS inner_z
FROM (
    SELECT id, community, sum(n)::BIGINT AS neighbors,
           sum(if(candidate = community, n, 0))::BIGINT AS inner_neighbors,
           count(*) AS communities_touched, 1 - sum(share ** 2) AS participation
    FROM ties
    GROUP BY id, community
)
WINDOW peers AS (PARTITION BY community)
