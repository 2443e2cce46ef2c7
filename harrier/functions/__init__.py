"""Column expressions: every per-row rule of the pipeline as a built-in Spark expression."""
