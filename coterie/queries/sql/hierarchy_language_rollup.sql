WITH RECURSIVE
labels AS (SELECT level, id, min(community) AS community FROM level_vertices GROUP BY ALL),
climbed AS (
    FROM labels WHERE level = 0
    UNION ALL
    SELECT l.level, c.id, l.community
    FROM climbed c
    JOIN labels l ON l.level = c.level + 1 AND l.id = c.community
),
languages AS (
    SELECT integers[6] AS id, arg_max(texts[8], line_pos) AS language
    FROM account_fields
    WHERE NOT starts_with(line, 'views') AND len(texts) >= 8
    GROUP BY id
)
SELECT level, community, language, count(*) AS members,
       (sum(count(*)) OVER (PARTITION BY level, community))::BIGINT AS size,
       members * 100 // size AS percent
FROM climbed
JOIN languages USING (id)
GROUP BY level, community, language
