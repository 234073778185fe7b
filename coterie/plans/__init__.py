"""Query plan helpers shared by the operators: skew joins, bounded windows and saved tables."""
