SELECT src, dst, weight FROM export_edges
