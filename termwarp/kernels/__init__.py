"""NumPy and Arrow helpers that run inside tasks, on one batch or tile at a time."""
