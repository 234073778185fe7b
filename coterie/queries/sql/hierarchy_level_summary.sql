WITH ids AS (
    SELECT level, id, min(community) AS community, min(self_weight) AS self_weight
    FROM level_vertices
    GROUP BY ALL
),
ends AS (
    SELECT e.level, unnest([a.community, b.community]) AS community, weight,
           a.community = b.community AS is_inner
    FROM level_edges e
    JOIN ids a ON a.level = e.level AND a.id = src
    JOIN ids b ON b.level = e.level AND b.id = dst
),
sums AS (
    SELECT level, size, coalesce(end_count, 0) AS end_count, own + coalesce(within, 0) AS inside,
           own + coalesce(incident, 0) AS total, sum(total) OVER (PARTITION BY level) AS m
    FROM (SELECT level, community, count(*) AS size, sum(self_weight) AS own FROM ids GROUP BY ALL)
    LEFT JOIN (
        SELECT level, community, count(*) AS end_count, sum(weight) AS incident,
               sum(weight) FILTER (is_inner) AS within
        FROM ends
        GROUP BY ALL
    ) USING (level, community)
)
SELECT level, sum(size)::BIGINT AS vertices, (sum(end_count) // 2)::BIGINT AS edges,
       count(*) AS communities, count(*) FILTER (size = 1) AS singletons, max(size) AS largest,
       max(m) AS total_weight, sum(if(m = 0, 0, inside / m - (total / m) ** 2)) AS modularity
FROM sums
GROUP BY level
