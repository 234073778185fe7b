SELECT src, dst, sum(weight) AS weight, a.community AS src_community, b.community AS dst_community,
       a.total AS src_total, b.total AS dst_total
FROM friend_edges
JOIN friend_state a ON a.id = src
JOIN friend_state b ON b.id = dst
GROUP BY ALL
