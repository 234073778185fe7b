WITH labels AS (
    SELECT id, unnest(['team_id', 'former_team_id']) AS labelling,
           unnest([coalesce(team_id, id), coalesce(former_team_id, id)]) AS label
    FROM (SELECT DISTINCT id FROM chat_ends)
    LEFT JOIN team_members ON numeric_id = id
),
shares AS (
    SELECT a.labelling, a.label, sum(sum(weight)) OVER (PARTITION BY a.labelling) AS m,
           sum(if(a.label = b.label, weight, 0)) / m
               - sum(weight) * sum(sum(weight)) OVER (PARTITION BY a.labelling, a.label) / m / m
               AS q
    FROM chat_ends e
    JOIN labels a ON a.id = e.id
    JOIN labels b ON b.id = e.other AND b.labelling = a.labelling
    GROUP BY a.labelling, a.id, a.label
)
SELECT labelling, count(DISTINCT label) AS communities, coalesce(max(m), 0) AS total_weight,
       coalesce(sum(q), 0) AS modularity, sum(greatest(q, 0)) AS clamped_modularity
FROM (VALUES ('team_id'), ('former_team_id')) AS labellings(labelling)
LEFT JOIN shares USING (labelling)
GROUP BY labelling
