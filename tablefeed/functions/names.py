"""Helpers for referencing columns with user-supplied names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in ``name`` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_safe_key(column_names: Sequence[str]) -> Column:
    """Combine the columns into a struct join key, in which null fields compare as equal."""
    return F.struct(
        *[quoted(name).alias(str(index)) for index, name in enumerate(column_names)]
    )
