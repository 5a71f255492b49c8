"""NumPy kernels that the operators run on one bounded-size block, shard or tile at a time."""
