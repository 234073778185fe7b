WITH cells AS (
    SELECT id, unnest(['language', 'mature', 'affiliate', 'dead_account']) AS attribute,
           unnest([language, mature::TEXT, affiliate::TEXT, dead_account::TEXT]) AS value
    FROM latest
),
by_value AS (
    SELECT a.attribute, count(*) AS ends, count(*) FILTER (a.value = b.value) AS same,
           count(*) / sum(count(*)) OVER (PARTITION BY a.attribute) AS share
    FROM friend_ends e
    JOIN cells a ON a.id = e.id AND a.value IS NOT NULL
    JOIN cells b ON b.id = e.other AND b.value IS NOT NULL AND b.attribute = a.attribute
    GROUP BY a.attribute, a.value
)
SELECT attribute, coalesce(sum(ends) // 2, 0)::BIGINT AS edges, sum(same) / sum(ends) AS same_share,
       sum(share ** 2) AS chance_share, same_share - chance_share AS modularity,
       if(count(ends) > 1, modularity / (1 - chance_share), NULL) AS assortativity
FROM (VALUES ('language'), ('mature'), ('affiliate'), ('dead_account')) AS names(attribute)
LEFT JOIN by_value USING (attribute)
GROUP BY attribute
