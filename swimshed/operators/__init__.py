"""General-purpose DataFrame operators, independent of the pool and census tables."""
