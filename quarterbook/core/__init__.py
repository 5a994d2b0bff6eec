"""Domain-independent utilities: skew-safe joins, sorting, graph algorithms and storage."""
