"""Column expressions for row-level transformations that require no shuffle."""
