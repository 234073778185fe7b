WITH lowered AS (
    SELECT id, k, m, least(s.community, best) AS label, label <> s.community AS changed,
           sum(k) OVER (PARTITION BY least(s.community, best)) AS total
    FROM friend_state s
    LEFT JOIN (
        SELECT id, arg_max(candidate, (score, candidate)) AS best
        FROM friend_gains WHERE score > 0 GROUP BY id
    ) USING (id)
),
scores AS (
    SELECT a.id, b.label AS choice,
           a.m * sum(weight) - a.k * (b.total - if(a.label = b.label, a.k, 0)) AS score
    FROM friend_ends e
    JOIN lowered a ON a.id = e.id
    JOIN lowered b ON b.id = e.other
    WHERE a.id <> b.id
    GROUP BY a.id, a.m, a.k, a.label, b.label, b.total
),
raised AS (
    SELECT id, k, greatest(label, best) AS community, community <> label AS changed
    FROM lowered
    LEFT JOIN (
        SELECT id, arg_max(choice, (score, choice)) AS best FROM scores WHERE score > 0 GROUP BY id
    ) USING (id)
)
SELECT 1 AS sweep, id, label AS community, total AS community_total, changed FROM lowered
UNION ALL
SELECT 2, id, community, sum(k) OVER (PARTITION BY community), changed FROM raised
