"""Staging tables for plans with corpus-sized shuffles, and helpers that bound batch and broadcast sizes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.plans import materialize
from tablefeed.plans.stages import temporary_folder, write_working_table
from tablefeed.session import use_default_settings

SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage with compression, and clean up the upstream shuffle files."""
    with use_default_settings(rows.sparkSession, SETTINGS):
        return materialize(rows)


@contextmanager
def temporary_stage(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table on exit. Derived results must be materialized inside the ``with`` block."""
    spark = rows.sparkSession
    with temporary_folder(spark, "temporary-stage") as staging_dir:
        with use_default_settings(spark, SETTINGS):
            write_working_table(rows, staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, since each is held twice outside the executor heap."""
    return use_default_settings(spark, SMALL_BATCH_SETTINGS)


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Avoids a sort, so the result is safe to broadcast.

    The count threshold is a power of two and at least 2.
    """
    bucket_sizes = dict(counts_df.groupBy(F.length(F.bin("count"))).count().collect())
    min_bits = 2
    while (
        sum(size for bit_length, size in bucket_sizes.items() if bit_length >= min_bits)
        > limit
    ):
        min_bits += 1
    return counts_df.filter(F.col("count") >= 2 ** (min_bits - 1))
