"""Column expressions and the Arrow kernel used by the operators."""
