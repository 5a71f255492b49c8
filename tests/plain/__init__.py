"""Unoptimized Python reference implementations of the jobs. They share no code with the library."""
