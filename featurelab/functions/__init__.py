"""Column-level rules shared by all operators."""
