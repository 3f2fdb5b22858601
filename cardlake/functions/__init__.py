"""Column expressions: text parsing, time buckets and exact money arithmetic."""
