"""Column expressions built only from Spark's built-in functions, so they stay inside whole-stage codegen."""
