WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY community) AS size
    FROM (FROM teams UNION SELECT other, community FROM neighbors JOIN teams USING (id))
)
SELECT a.community AS community_a, b.community AS community_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM audience a
JOIN audience b ON a.id = b.id AND a.community < b.community
GROUP BY a.community, b.community, a.size, b.size
HAVING similarity >= 0.25
