WITH cells AS (
    SELECT compared_with, community, class, count(*)::DOUBLE AS n,
           sum(count(*)) OVER (PARTITION BY compared_with, community) AS in_community,
           sum(count(*)) OVER (PARTITION BY compared_with, class) AS in_class,
           sum(count(*)) OVER (PARTITION BY compared_with) AS total,
           row_number() OVER (PARTITION BY compared_with, community ORDER BY count(*) DESC) AS place
    FROM (
        SELECT 'language' AS compared_with, community, language AS class FROM team_accounts
        UNION ALL SELECT 'former_team_id', team_id, former_team_id::TEXT FROM team_members
    )
    WHERE community IS NOT NULL AND class IS NOT NULL
    GROUP BY compared_with, community, class
),
sums AS (
    SELECT compared_with, coalesce(sum(n), 0)::BIGINT AS vertices,
           count(DISTINCT community) AS communities, count(DISTINCT class) AS classes,
           sum(n / total) FILTER (place = 1) AS purity,
           sum(n / total * ln(n * total / in_community / in_class)) AS information,
           -sum(n / total * ln(in_community / total * in_class / total)) AS entropies,
           sum(n * (n - 1)) AS both_pairs, sum(n * (in_community - 1)) AS a,
           sum(n * (in_class - 1)) AS b, sum(n * (total - 1)) AS all_pairs
    FROM (VALUES ('former_team_id'), ('language')) AS names(compared_with)
    LEFT JOIN cells USING (compared_with)
    GROUP BY compared_with
)
SELECT compared_with, vertices, communities, classes, purity,
       2 * information / nullif(entropies, 0) AS nmi,
       (both_pairs * all_pairs - a * b) / nullif((a + b) / 2 * all_pairs - a * b, 0)
           AS adjusted_rand
FROM sums
