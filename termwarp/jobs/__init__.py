"""Batch jobs that read input paths and write to an output path, never overwriting existing data."""
