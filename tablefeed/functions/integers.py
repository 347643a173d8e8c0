"""Exact integer arithmetic for 64-bit offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, truncating towards zero. Using ``/`` would cast to double and lose precision."""
    return F.call_function("div", dividend, divisor)
