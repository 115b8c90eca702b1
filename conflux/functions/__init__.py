"""Column-expression building blocks: record contracts, delivery paths, JSON fields."""
