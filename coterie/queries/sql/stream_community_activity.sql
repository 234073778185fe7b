WITH labelled AS (
    SELECT changed_at::DATE AS day, is_add,
           coalesce(a.community, src) AS near, coalesce(b.community, dst) AS far
    FROM changes
    LEFT JOIN teams a ON a.id = src
    LEFT JOIN teams b ON b.id = dst
)
SELECT day, near AS community,
       count(*) FILTER (near = far AND is_add) AS inner_adds,
       count(*) FILTER (near = far AND NOT is_add) AS inner_removes,
       count(*) FILTER (near <> far AND is_add) AS outer_adds,
       count(*) FILTER (near <> far AND NOT is_add) AS outer_removes
FROM (FROM labelled UNION ALL SELECT day, is_add, far, near FROM labelled WHERE near <> far)
GROUP BY day, near
