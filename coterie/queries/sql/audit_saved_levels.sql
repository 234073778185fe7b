WITH versions AS (SELECT DISTINCT * FROM level_vertices),
ids AS (SELECT level, id, count(*) AS lines FROM versions GROUP BY ALL),
checked AS (
    SELECT level, community,
           abs(community_total - sum(degree + self_weight) OVER (PARTITION BY level, community))
               > 0.000001 AS is_wrong
    FROM versions
)
SELECT level,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(*) FILTER (well_formed) - count(DISTINCT line) FILTER (well_formed) AS repeated_lines,
       (SELECT count(*) FROM ids WHERE level = f.level AND lines > 1) AS conflicting_ids,
       (SELECT count(*) FROM level_edges e
        LEFT JOIN ids a ON a.level = e.level AND a.id = src
        LEFT JOIN ids b ON b.level = e.level AND b.id = dst
        WHERE e.level = f.level AND (a.id IS NULL OR b.id IS NULL)) AS dangling_edges,
       if(level + 1 IN (SELECT level FROM ids),
          (SELECT count(DISTINCT community) FROM checked c
           ANTI JOIN ids up ON up.level = c.level + 1 AND up.id = c.community
           WHERE c.level = f.level),
          NULL) AS orphan_communities,
       (SELECT count(DISTINCT community) FROM checked WHERE level = f.level AND is_wrong)
           AS wrong_totals
FROM level_fields f
GROUP BY level
