"""Column expressions and the small array helpers that tasks use."""
