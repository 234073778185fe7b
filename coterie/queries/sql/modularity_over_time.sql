WITH days AS (SELECT DISTINCT changed_at::DATE AS day FROM changes),
spells AS (
    SELECT src, dst, is_add, changed_at::DATE AS first_day,
           lead(changed_at::DATE, 1, 'infinity') OVER (
               PARTITION BY src, dst ORDER BY changed_at, change_id
           ) AS end_day
    FROM (FROM changes UNION ALL SELECT NULL, '-infinity'::TIMESTAMP, true, * FROM friend_pairs)
),
ends AS (
    SELECT day, unnest([coalesce(a.community, src), coalesce(b.community, dst)]) AS community,
           coalesce(a.community, src) = coalesce(b.community, dst) AS is_inner
    FROM spells
    LEFT JOIN teams a ON a.id = src
    LEFT JOIN teams b ON b.id = dst
    JOIN days ON is_add AND day >= first_day AND day < end_day
)
SELECT day, coalesce(sum(n) // 2, 0)::BIGINT AS edges,
       coalesce(sum(inside) // 2, 0)::BIGINT AS inner_edges,
       coalesce(sum(inside) / sum(n) - sum(n ** 2) / sum(n) ** 2, 0) AS modularity
FROM days
LEFT JOIN (
    SELECT day, count(*) AS n, count(*) FILTER (is_inner) AS inside
    FROM ends
    GROUP BY day, community
) USING (day)
GROUP BY day
