WITH totals AS (
    SELECT community AS label, sum(weight) AS total, sum(sum(weight)) OVER () AS m
    FROM chat_ends
    GROUP BY community
),
best AS (
    SELECT community, candidate AS partner, link_weight, a.m,
           link_weight * a.m - a.total * b.total AS score
    FROM (SELECT community, candidate, sum(weight) AS link_weight FROM chat_ends GROUP BY ALL)
    JOIN totals a ON a.label = community
    JOIN totals b ON b.label = candidate
    WHERE community <> candidate AND score > 0
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY score DESC, candidate DESC) = 1
)
SELECT a.community, a.partner, a.link_weight, 2 * a.score / a.m / a.m AS gain,
       b.partner = a.community AS mutual
FROM best a
JOIN best b ON b.community = a.partner
