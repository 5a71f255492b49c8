"""Operators that turn web-scale text into training data for language models."""
