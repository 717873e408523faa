"""Column expressions: parsing, derived features, measures and exact arithmetic."""
