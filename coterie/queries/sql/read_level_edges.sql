SELECT level, src, dst, weight FROM level_edges
