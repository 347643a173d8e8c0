"""Column expressions shared by the sources, sinks and operators."""
