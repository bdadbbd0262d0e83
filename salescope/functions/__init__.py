"""Column expressions. Each takes columns or their names and compiles to built-in functions."""
