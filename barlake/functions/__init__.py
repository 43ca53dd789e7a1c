"""Column expressions and windows shared by the operators."""
