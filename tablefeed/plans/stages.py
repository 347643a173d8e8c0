"""Helpers to truncate lineage in a way that survives executor loss, and to union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablefeed.session import use_default_settings, hadoop_path, new_scratch_path

WORKING_TABLE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_working_table(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Write an intermediate Parquet table. Encodings favor write speed, as it is read only once or twice."""
    with use_default_settings(rows.sparkSession, WORKING_TABLE_SETTINGS):
        rows.write.option("parquet.enable.dictionary", False).parquet(
            folder, partitionBy=list(partition_by)
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    Unlike caching, this pins the result of a non-deterministic plan and gives the optimizer accurate
    size statistics for the next join.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    write_working_table(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new shared folder that is deleted on exit. Derived results must be written elsewhere before then."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so that streaming epochs do not leak tables."""
    spark = rows.sparkSession
    with temporary_folder(spark, "temporary-table") as folder:
        write_working_table(rows, folder)
        yield spark.read.schema(rows.schema).parquet(folder)


def materialize_observing(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, [
        observation.get[str(index)] for index in range(len(aggregates))
    ]


def materialize_counting(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and count the rows matching each condition in the same pass."""
    return materialize_observing(rows, *map(F.count_if, conditions))


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
