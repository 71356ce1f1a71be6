"""Column expressions: tokens, JSON fields, splits and test statistics."""
