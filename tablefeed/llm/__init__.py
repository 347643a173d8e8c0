"""Operators that prepare text and embeddings for training language models.

Each module implements one DataFrame operator, and ``jobs`` applies them to the input tables.
Nothing else in the library depends on this package.
"""
