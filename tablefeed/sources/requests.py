"""Validate a table of source requests and generate their rows in bulk, without opening a source per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.integers import integer_divide
from tablefeed.functions.once import with_column_once
from tablefeed.functions.text import (
    BATCH_LABEL,
    CONTINUOUS_LABEL,
    MICROBATCH_LABEL,
    format_template,
    whole,
)
from tablefeed.plans import expand
from tablefeed.sources.options import DEFAULTS, INTEGER_PATTERN, ROW_INTERVAL_MS

SOURCE_KINDS = ("batch", "microbatch", "continuous")


def resolve_options(requests_df: DataFrame) -> DataFrame:
    """Add each request's lowercase source kind, first validation error and, if valid, resolved option values.

    The ``problem`` column holds the error: 'kind', 'not_integer', or the name of the out-of-range option.
    Request options are parsed as 32-bit integers.
    """
    options = F.struct(
        F.lower("source_kind").alias("kind"),
        *[_option_value(name).alias(name) for name in DEFAULTS],
    )
    kind, num_partitions, rows_per_partition, start, end = (
        F.col(f"options.{name}")
        for name in ("kind", "partitions", "rowsperpartition", "start", "end")
    )
    is_continuous = kind == "continuous"
    has_parse_error = num_partitions.isNull() | F.when(
        is_continuous, start.isNull() | end.isNull()
    ).otherwise(rows_per_partition.isNull())
    validation_error = (
        F.when(kind.isNull() | ~kind.isin(*SOURCE_KINDS), "kind")
        .when(has_parse_error, "not_integer")
        .when(num_partitions < 1, "partitions")
        .when(~is_continuous & (rows_per_partition < 1), "rowsperpartition")
        .when(is_continuous & (end <= start), "end")
    )
    is_valid = F.col("problem").isNull()
    return with_column_once(
        with_column_once(requests_df, "options", options), "problem", validation_error
    ).select(
        *requests_df.columns,
        kind,
        "problem",
        F.when(is_valid, num_partitions).alias("partition_count"),
        F.when(is_valid & ~is_continuous, rows_per_partition).alias(
            "rows_per_partition"
        ),
        F.when(is_valid & is_continuous, start.cast("long")).alias("start_offset"),
        F.when(is_valid & is_continuous, end.cast("long")).alias("end_offset"),
    )


def generate_batch_rows(requests_df: DataFrame) -> DataFrame:
    """Generate the rows the batch source would return for each valid batch request."""
    rows_per_partition = F.col("rows_per_partition")
    return _generate_positions(
        requests_df, "batch", F.lit(0), rows_per_partition
    ).select(
        "request_id",
        "source_partition",
        "row_offset",
        _format_label(BATCH_LABEL, F.lit(0), rows_per_partition),
    )


def generate_microbatch_rows(requests_df: DataFrame) -> DataFrame:
    """Generate trigger_count epochs of rows for each valid micro-batch request."""
    offsets_per_epoch = F.col("rows_per_partition").cast("long")
    epoch_id = integer_divide(F.col("row_offset") - 1, offsets_per_epoch)
    return _generate_positions(
        requests_df, "microbatch", F.lit(0), offsets_per_epoch * F.col("trigger_count")
    ).select(
        "request_id",
        "source_partition",
        "row_offset",
        epoch_id.alias("epoch_id"),
        _format_label(
            MICROBATCH_LABEL,
            epoch_id * offsets_per_epoch,
            (epoch_id + 1) * offsets_per_epoch,
        ),
    )


def generate_continuous_rows(requests_df: DataFrame) -> DataFrame:
    """Generate the rows each valid continuous request would emit within run_ms, with their scheduled emit times."""
    start = F.col("start_offset")
    end = F.col("end_offset")
    num_offsets = F.least(
        end - start,
        integer_divide(F.coalesce("run_ms", F.lit(0)), F.lit(ROW_INTERVAL_MS)),
    )
    return _generate_positions(requests_df, "continuous", start, num_offsets).select(
        "request_id",
        "source_partition",
        "row_offset",
        ((F.col("row_offset") - start) * ROW_INTERVAL_MS).alias("due_ms"),
        _format_label(CONTINUOUS_LABEL, start, end),
    )


def _option_value(name: str) -> Column:
    """Parse the last value set for an option, returning its default if unset or null if it is not an integer."""
    last_option = F.try_element_at(
        F.filter("option_list", lambda option: F.lower(option["opt_key"]) == name),
        F.lit(-1),
    )
    raw_value = last_option["opt_value"]
    return F.when(last_option.isNull(), DEFAULTS[name]).when(
        raw_value.rlike(whole(INTEGER_PATTERN)), raw_value.try_cast("int")
    )


def _generate_positions(
    requests_df: DataFrame, kind: str, start: Column, num_offsets: Column
) -> DataFrame:
    """Expand each valid request of ``kind`` to one row per partition and offset in (start, start + num_offsets]."""
    valid_df = (
        resolve_options(requests_df)
        .filter((F.col("kind") == kind) & F.col("problem").isNull())
        .withColumn("depth", num_offsets.cast("long"))
    )
    index = F.col("index")
    num_offsets = F.col("depth")
    return expand(
        valid_df, F.col("partition_count") * F.greatest(num_offsets, F.lit(0)), "index"
    ).withColumns(
        {
            "source_partition": (integer_divide(index, num_offsets) + 1).cast("int"),
            "row_offset": start + index % num_offsets + 1,
        }
    )


def _format_label(template: str, start: Column, end: Column) -> Column:
    fields = {
        "partition": F.col("source_partition"),
        "offset": F.col("row_offset"),
        "start": start,
        "end": end,
    }
    return format_template(template, **fields).alias("string_value")
