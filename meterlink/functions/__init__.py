"""Column expressions for registry strings, numbers, dates and codes."""
