SELECT community, members, inner_pairs, cut_pairs,
       inner_pairs / nullif(members * (members - 1) / 2, 0) AS density,
       cut_pairs / nullif(least(volume, (SELECT count(*) FROM neighbors) - volume), 0)
           AS conductance
FROM (
    SELECT a.community, count(DISTINCT a.id) AS members, count(other) AS volume,
           count(*) FILTER (a.community = b.community) // 2 AS inner_pairs,
           volume - 2 * inner_pairs AS cut_pairs
    FROM teams a
    LEFT JOIN neighbors e ON e.id = a.id
    LEFT JOIN teams b ON b.id = e.other
    GROUP BY a.community
)
