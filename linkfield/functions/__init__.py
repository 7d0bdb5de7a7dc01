"""Column expressions and executor-side NumPy kernels."""
