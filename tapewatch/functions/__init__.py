"""Column expressions for timestamp arithmetic, price metrics and JSON payloads."""
