"""Column expressions and supporting regular expressions."""
