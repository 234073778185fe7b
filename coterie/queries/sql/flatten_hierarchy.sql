SELECT id, community FROM top_labels
