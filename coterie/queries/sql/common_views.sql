-- Views of the tables that the statements in this folder share.
WITH RECURSIVE
friend_edges AS (
    SELECT numeric_id_1 AS src, numeric_id_2 AS dst, 1::DOUBLE AS weight
    FROM friendships
    WHERE numeric_id_1 IS NOT NULL AND numeric_id_2 IS NOT NULL
),
chat_edges AS (
    SELECT src, dst, weight
    FROM interactions
    WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) AND weight > 0
),
teams AS (
    SELECT numeric_id AS id, team_id AS community FROM team_members WHERE team_id IS NOT NULL
),
-- Each edge from both ends, with the label of this end and of the other.
friend_ends AS (
    SELECT e.*, coalesce(a.community, e.id) AS community, coalesce(b.community, other) AS candidate
    FROM (FROM friend_edges UNION ALL SELECT dst, src, 1 FROM friend_edges) e(id, other, weight)
    LEFT JOIN teams a ON a.id = e.id
    LEFT JOIN teams b ON b.id = e.other
),
chat_ends AS (
    SELECT e.*, coalesce(a.community, e.id) AS community, coalesce(b.community, other) AS candidate
    FROM (FROM chat_edges UNION ALL SELECT dst, src, weight FROM chat_edges) e(id, other, weight)
    LEFT JOIN teams a ON a.id = e.id
    LEFT JOIN teams b ON b.id = e.other
),
friend_pairs AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM friend_edges e
    WHERE e.src <> e.dst
),
neighbors AS (
    SELECT DISTINCT id, other FROM friend_ends WHERE id <> other
),
-- The friendship graph with all listed team members, labelled by team.
friend_state AS (
    SELECT id, community, sum(weight) AS k,
           sum(if(id = other, weight, 0)) AS self_weight,
           sum(if(community = candidate, weight, 0)) AS inside,
           sum(sum(weight)) OVER (PARTITION BY community) AS total,
           sum(sum(weight)) OVER () AS m
    FROM (
        FROM friend_ends
        UNION ALL
        SELECT numeric_id, NULL, 0, coalesce(team_id, numeric_id), NULL FROM team_members
    )
    GROUP BY id, community
),
friend_gains AS (
    SELECT l.id, s.community, l.candidate, s.m,
           s.m * l.w - s.k * (t.total - if(l.candidate = s.community, s.k, 0)) AS score
    FROM (SELECT id, candidate, sum(weight) AS w FROM friend_ends WHERE id <> other GROUP BY ALL) l
    JOIN friend_state s USING (id)
    JOIN (SELECT DISTINCT community, total FROM friend_state) t ON t.community = l.candidate
),
latest AS (
    SELECT numeric_id AS id, * EXCLUDE (numeric_id, record_id)
    FROM accounts
    QUALIFY row_number() OVER (
        PARTITION BY numeric_id ORDER BY updated_at DESC NULLS LAST, record_id DESC
    ) = 1
),
team_accounts AS (
    FROM teams JOIN latest USING (id)
),
changes AS (
    SELECT DISTINCT change_id, changed_at, change_kind = 'add' AS is_add,
           least(numeric_id_1, numeric_id_2) AS src, greatest(numeric_id_1, numeric_id_2) AS dst
    FROM friendship_changes
    WHERE numeric_id_1 <> numeric_id_2 AND changed_at IS NOT NULL
      AND change_kind IN ('add', 'remove')
),
export_edges AS (
    SELECT src, dst, 1::DOUBLE AS weight
    FROM (
        SELECT try_cast(split_part(line, ',', 1) AS BIGINT) AS src,
               try_cast(split_part(line, ',', 2) AS BIGINT) AS dst
        FROM edge_lines
        WHERE regexp_full_match(line, '[+-]?[0-9]+,[+-]?[0-9]+(,.*)?', 's')
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL
),
account_fields AS (
    SELECT line_pos, line, row_number() OVER (ORDER BY line_pos) - 2 AS line_number,
           string_split(line, ',') AS texts,
           [if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL)
            FOR t IN string_split(line, ',')] AS integers
    FROM account_lines
),
level_fields AS (
    SELECT line, folder LIKE '%vertices' AS is_vertex,
           regexp_extract(folder, '[0-9]+')::INTEGER AS level,
           regexp_extract_all(line, '-?[0-9][-0-9.E]*') AS texts,
           try_cast(texts[1] AS BIGINT) AS a, try_cast(texts[2] AS BIGINT) AS b,
           try_cast(texts[3] AS DOUBLE) AS x, try_cast(texts[4] AS DOUBLE) AS y,
           try_cast(texts[5] AS DOUBLE) AS z,
           coalesce(
               regexp_full_match(line, replace(if(
                   is_vertex,
                   '\(-?[0-9]+,\{Type of Community:-?[0-9]+,TotalDegreeOfCommunity:#,'
                       || 'inDegreeOfCommunity:#,degreeOfNode:#\}\)',
                   'Edge\(-?[0-9]+,-?[0-9]+,#\)'
               ), '#', '[0-9]+(\.[0-9]+)?(E-?[0-9]+)?'))
               AND a IS NOT NULL AND b IS NOT NULL AND isfinite(x)
               AND (NOT is_vertex OR (isfinite(y) AND isfinite(z))),
               false
           ) AS well_formed
    FROM level_lines
    WHERE regexp_full_match(folder, 'level_[0-9]+_(vertices|edges)')
),
level_vertices AS (
    SELECT level, a AS id, b AS community, x AS community_total, y AS self_weight, z AS degree, line
    FROM level_fields
    WHERE well_formed AND is_vertex
),
level_edges AS (
    SELECT level, a AS src, b AS dst, x AS weight
    FROM (SELECT DISTINCT * FROM level_fields WHERE well_formed AND NOT is_vertex)
),
chains AS (
    SELECT level, id, community FROM level_vertices WHERE level = 0
    UNION ALL
    SELECT v.level, c.id, v.community
    FROM chains c
    JOIN level_vertices v ON v.level = c.level + 1 AND v.id = c.community
),
top_labels AS (
    SELECT id, community FROM chains WHERE level = (SELECT max(level) FROM level_vertices)
)
