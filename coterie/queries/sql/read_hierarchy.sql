SELECT level, id, community FROM level_vertices
