SELECT coalesce(2 * sum(weight), 0) AS total_weight FROM chat_edges
