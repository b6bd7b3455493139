"""Column expressions and special mathematical functions that Spark does not provide."""
