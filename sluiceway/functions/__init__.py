"""Column expressions and NumPy routines that run inside Spark tasks."""
