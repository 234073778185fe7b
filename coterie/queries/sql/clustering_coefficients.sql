WITH corners AS (
    SELECT unnest([p.src, p.dst, q.dst]) AS id,
           a.community = b.community AND b.community = c.community AS is_inner
    FROM friend_pairs p
    JOIN friend_pairs q ON q.src = p.dst
    SEMI JOIN friend_pairs r ON r.src = p.src AND r.dst = q.dst
    LEFT JOIN teams a ON a.id = p.src
    LEFT JOIN teams b ON b.id = p.dst
    LEFT JOIN teams c ON c.id = q.dst
)
SELECT id, n AS neighbors, count(corners.id) AS triangles,
       count(*) FILTER (is_inner) AS inner_triangles,
       if(n = 1, 0, triangles / (n * (n - 1) / 2)) AS coefficient
FROM (SELECT id, count(*) AS n FROM neighbors GROUP BY id)
LEFT JOIN corners USING (id)
GROUP BY id, n
