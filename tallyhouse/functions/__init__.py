"""Column expressions for lenient parsing, UTC dates and exact monetary arithmetic."""
