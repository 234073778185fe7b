WITH ids AS (
    FROM (SELECT id, count(*) AS degree FROM friend_ends GROUP BY id)
    FULL JOIN (SELECT numeric_id AS id, count(*) AS records FROM accounts GROUP BY id) USING (id)
)
SELECT (SELECT count(*) FROM friend_edges) AS edge_rows,
       (SELECT count(*) FROM friendships) - (SELECT count(*) FROM friend_edges) AS incomplete_rows,
       (SELECT count(*) FROM friend_edges WHERE src = dst) AS loop_rows,
       (SELECT count(DISTINCT (src, dst)) FROM friend_edges) AS ordered_pairs,
       (SELECT count(DISTINCT (id, other)) FROM friend_ends WHERE id <= other) AS unordered_pairs,
       count(*) AS vertices,
       count(*) FILTER (degree IS NULL) AS isolated_vertices,
       count(*) FILTER (records IS NULL) AS unknown_vertices,
       count(*) FILTER (records > 1) AS repeated_accounts,
       coalesce(max(degree), 0) AS max_degree,
       coalesce(sum(degree), 0)::DOUBLE AS total_weight,
       (SELECT 2 * count(DISTINCT (src, dst)) FROM friend_edges)::DOUBLE AS compat_total_weight
FROM ids
