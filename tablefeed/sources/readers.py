"""Python helpers for reading the row sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.integers import integer_divide
from tablefeed.functions.text import CONTINUOUS_LABEL, format_template
from tablefeed.registry import register
from tablefeed.sources.options import (
    ROW_INTERVAL_MS,
    parse_positive_int_option,
    parse_bool_option,
    parse_range_options,
)


def batch_rows(spark: SparkSession, **options) -> DataFrame:
    """Read the batch source. Options: partitions, rowsPerPartition, withOffsets."""
    register(spark)
    return spark.read.format("rowgen").options(**options).load()


def microbatch_rows(spark: SparkSession, **options) -> DataFrame:
    """Read the micro-batch source. Options: partitions, rowsPerPartition, maxEpochs, withOffsets."""
    register(spark)
    return spark.readStream.format("rowgen").options(**options).load()


def paced_rows(spark: SparkSession, **options) -> DataFrame:
    """Read the continuous source, which supports any sink. Options: partitions, start, end, withOffsets."""
    register(spark)
    return spark.readStream.format("paced").options(**options).load()


def low_latency_rows(spark: SparkSession, **options) -> DataFrame:
    """Generate the same rows as ``paced_rows`` for ``trigger(continuous=...)``, which does not support Python sources.

    Rows are derived from Spark's rate source. With this trigger, each partition permanently occupies a task
    slot, delivery is at-least-once, and only the console, memory and Kafka sinks are supported.
    """
    options = {name.lower(): value for name, value in options.items()}
    num_partitions, (start, end) = parse_positive_int_option(
        options, "partitions"
    ), parse_range_options(options)
    rate_options = {
        "numPartitions": num_partitions,
        "rowsPerSecond": num_partitions * 1000 // ROW_INTERVAL_MS,
    }
    source_partition = (F.col("value") % num_partitions + 1).cast("int")
    offset = integer_divide(F.col("value"), F.lit(num_partitions)) + start + 1
    label = format_template(
        CONTINUOUS_LABEL,
        partition=source_partition,
        offset=offset,
        start=F.lit(start),
        end=F.lit(end),
    )
    columns = [label.alias("string_value")]
    if parse_bool_option(options, "withoffsets"):
        columns += [
            source_partition.alias("source_partition"),
            offset.alias("row_offset"),
        ]
    return (
        spark.readStream.format("rate")
        .options(**rate_options)
        .load()
        .filter(offset <= end)
        .select(*columns)
    )
