"""Column expressions for UTC arithmetic, string parsing and window metadata formatting."""
