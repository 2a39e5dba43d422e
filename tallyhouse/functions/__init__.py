"""Column expressions for invoice fields, using only Spark built-in functions."""
