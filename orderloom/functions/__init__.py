"""Column expressions that parse and clean individual values without a shuffle."""
