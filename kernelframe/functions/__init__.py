"""Column expressions and vectorised NumPy kernels used inside Spark tasks."""
