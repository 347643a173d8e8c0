"""Partitioned row generators for batch, micro-batch and continuous reads."""
