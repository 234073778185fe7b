SELECT id, community, if(m = 0, 0, inside / m - k * total / m / m) AS q, greatest(q, 0) AS clamped_q
FROM friend_state
