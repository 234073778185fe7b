SELECT * EXCLUDE (line) FROM level_vertices
