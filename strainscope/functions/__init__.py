"""Column expressions, and the few NumPy kernels that run inside tasks."""
