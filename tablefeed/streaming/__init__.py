"""Structured Streaming jobs over partitioned logs, with exactly-once output to audited folders."""
