SELECT id, a.id IS NOT NULL AS has_account, e.id IS NOT NULL AS has_edge, a.* EXCLUDE (id)
FROM (SELECT DISTINCT id FROM friend_ends) e
FULL JOIN latest a USING (id)
