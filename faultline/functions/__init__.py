"""Column expressions for log parsing, UTC timestamps, JSON fields and number formatting."""
