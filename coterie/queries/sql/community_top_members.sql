WITH inside AS (
    SELECT a.id, count(*) AS n
    FROM neighbors e
    JOIN teams a ON a.id = e.id
    JOIN teams b ON b.id = e.other AND b.community = a.community
    GROUP BY a.id
)
SELECT community,
       (row_number() OVER (
           PARTITION BY community ORDER BY n DESC NULLS LAST, views DESC NULLS LAST, id
       ))::INTEGER AS place,
       id, coalesce(n, 0) AS inner_neighbors, views, language
FROM teams
LEFT JOIN inside USING (id)
LEFT JOIN latest USING (id)
QUALIFY place <= 5
