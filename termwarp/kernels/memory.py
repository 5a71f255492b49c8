"""Helpers to reduce the memory footprint of idle Python workers."""

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy back to the operating system.

    An executor keeps several workers per core and can assign any step to any of them. Without
    this call, each worker retains the peak memory of the largest step it has run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
