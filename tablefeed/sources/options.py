"""Defaults, parsing and validation for row source options."""

from __future__ import annotations

import re
from collections.abc import Mapping

# Default option values. Option names are case-insensitive, and unknown options are ignored.
DEFAULTS = {"partitions": 5, "rowsperpartition": 5, "start": 0, "end": 1_000_000}
INTEGER_PATTERN = "[+-]?[0-9]+"

# A continuous source emits one row per partition at this interval.
ROW_INTERVAL_MS = 500


def parse_int_option(options: Mapping[str, str], name: str, bits: int = 32) -> int:
    """Parse a signed integer option, using its default if unset."""
    raw_value = str(options.get(name, DEFAULTS.get(name)))
    if not re.fullmatch(INTEGER_PATTERN, raw_value) or not -(1 << (bits - 1)) <= int(
        raw_value
    ) < 1 << (bits - 1):
        raise ValueError(
            f"Option {name} must be a {bits}-bit integer, not {raw_value!r}"
        )
    return int(raw_value)


def parse_positive_int_option(options: Mapping[str, str], name: str) -> int:
    """Parse an integer option that must be at least 1."""
    value = parse_int_option(options, name)
    if value < 1:
        raise ValueError(f"Option {name} must be at least 1, not {value}")
    return value


def parse_bool_option(options: Mapping[str, str], name: str) -> bool:
    """Parse a boolean option, defaulting to false."""
    raw_value = str(options.get(name, "false")).lower()
    if raw_value not in ("true", "false"):
        raise ValueError(f"Option {name} must be true or false, not {raw_value!r}")
    return raw_value == "true"


def parse_range_options(options: Mapping[str, str]) -> tuple[int, int]:
    """Parse the start and end offsets of a continuous source as 64-bit integers."""
    start = parse_int_option(options, "start", 64)
    end = parse_int_option(options, "end", 64)
    if end <= start:
        raise ValueError(
            f"Option end must be above start, but end is {end} and start is {start}"
        )
    return start, end
