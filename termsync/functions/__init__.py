"""Column expressions built only from Spark's own functions (they stay in codegen)."""
