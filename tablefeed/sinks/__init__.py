"""Audited sinks, which record the attempt that wrote each row and expose only committed rows."""
