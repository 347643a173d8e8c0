"""Helpers for small array columns in log rows, such as receipts and offset vectors."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefeed.functions.once import evaluate_once


def select_struct_fields(
    structs: Column, *field_names: str, required: int = 0
) -> Column:
    """Project each struct to ``field_names``, dropping structs with a null in the first ``required`` of them."""

    def has_required_fields(element: Column) -> Column:
        return reduce(
            operator.and_,
            [element[name].isNotNull() for name in field_names[:required]],
            F.lit(True),
        )

    return F.transform(
        F.filter(structs, has_required_fields),
        lambda element: _project_struct(element, field_names),
    )


def max_struct_per_key(structs: Column, *keys: str) -> Column:
    """Deduplicate an array by ``keys``, keeping the maximum struct. The keys must be the leading fields.

    A descending sort puts the maximum first for each key, so this is O(n log n) rather than O(n^2).
    """

    def keep_first_per_key(sorted_structs: Column) -> Column:
        def is_first_for_key(element: Column, index: Column) -> Column:
            return (index == 0) | (
                _project_struct(element, keys)
                != _project_struct(F.get(sorted_structs, index - 1), keys)
            )

        return F.filter(sorted_structs, is_first_for_key)

    return evaluate_once(F.sort_array(structs, asc=False), keep_first_per_key)


def _project_struct(struct: Column, field_names: Sequence[str]) -> Column:
    return F.struct(*[struct[name].alias(name) for name in field_names])
