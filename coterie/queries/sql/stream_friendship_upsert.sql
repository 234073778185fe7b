SELECT src, dst, change_id AS last_change_id
FROM changes
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
    AND is_add
UNION ALL
SELECT src, dst, NULL FROM friend_pairs ANTI JOIN changes USING (src, dst)
