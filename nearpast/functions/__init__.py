"""Column expressions and parsers for their configuration strings."""
