"""Prevent Spark from evaluating an expensive expression, such as a parse, more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so Spark does not inline its expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))
