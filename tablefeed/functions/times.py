"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions.integers import integer_divide

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column | str, period_us: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC period of ``period_us`` microseconds, such as an hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_us)))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp`` as days since 1970-01-01."""
    return integer_divide(
        F.unix_micros(period_start(timestamp, DAY_US)), F.lit(DAY_US)
    ).cast("int")


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether ``timestamp_col`` is earlier than ``cutoff``, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError(f"{cutoff} has no time zone")
    return F.col(timestamp_col) < F.lit(cutoff)
