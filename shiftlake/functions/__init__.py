"""Column expressions (built-in Spark functions only) and domain constants."""
