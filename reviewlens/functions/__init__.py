"""Column expressions and matrix operations shared across jobs."""
