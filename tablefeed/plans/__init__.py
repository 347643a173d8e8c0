"""DataFrame building blocks that preserve parallelism under heavy key skew."""

from tablefeed.plans.expand import expand
from tablefeed.plans.joins import join_overlaps, join_ranges, lookup, narrowed
from tablefeed.plans.ordering import with_position, with_preceding
from tablefeed.plans.stages import (
    materialize,
    materialize_counting,
    materialize_observing,
    temporary_table,
    union_all,
)

__all__ = [
    "expand",
    "join_overlaps",
    "join_ranges",
    "lookup",
    "materialize",
    "materialize_counting",
    "materialize_observing",
    "narrowed",
    "temporary_table",
    "union_all",
    "with_position",
    "with_preceding",
]
