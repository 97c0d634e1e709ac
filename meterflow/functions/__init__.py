"""Column expressions for timestamp arithmetic, text parsing, error metrics and alert scores."""
