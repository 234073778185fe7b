WITH former AS (
    SELECT former_team_id, count(*) AS former_size, count(*) FILTER (team_id IS NULL) AS unassigned,
           count(DISTINCT team_id) AS successors
    FROM team_members
    WHERE former_team_id IS NOT NULL
    GROUP BY former_team_id
),
best AS (
    SELECT former_team_id, team_id, shared, shared / (former_size + size - shared) AS jaccard
    FROM (SELECT former_team_id, team_id, count(*) AS shared FROM team_members GROUP BY ALL)
    JOIN former USING (former_team_id)
    JOIN (SELECT team_id, count(*) AS size FROM team_members GROUP BY ALL) USING (team_id)
    QUALIFY row_number() OVER (PARTITION BY former_team_id ORDER BY jaccard DESC, team_id DESC) = 1
)
SELECT former_team_id AS former_community, former_size, unassigned, successors,
       team_id AS successor, coalesce(shared, 0) AS shared, coalesce(jaccard, 0) AS jaccard
FROM former
LEFT JOIN best USING (former_team_id)
