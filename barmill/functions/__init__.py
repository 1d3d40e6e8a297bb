"""Column expressions that use only built-in Spark functions, so they stay within whole-stage codegen."""
