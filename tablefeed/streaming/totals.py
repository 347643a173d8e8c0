"""Streaming running totals whose state can be repartitioned without reprocessing the stream.

Spark fixes the number of state partitions when a checkpoint is created. To change it, the state is read from the
old checkpoint as a table and used to seed a new query. Sum, min and max combine partial aggregates the same way
as raw rows, so the seed is simply unioned with the input and all work stays in Spark's native aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.plans.ordering import AggregateFn
from tablefeed.plans.stages import write_working_table
from tablefeed.session import forced_settings, hadoop_path, qualify
from tablefeed.sinks.storage import Folder
from tablefeed.sinks.writing import write_stream_audited

SEED_FILE = "seed.json"


@dataclass(frozen=True)
class RunningTotals:
    """Named aggregates grouped by ``keys``, each applying ``F.sum``, ``F.min`` or ``F.max`` to an integer column.

    A query's ``folder`` contains its checkpoint, its seed, and the audited output folder ``totals`` that it updates.
    """

    keys: Sequence[str]
    totals: Mapping[str, tuple[AggregateFn, Column]]

    def start(
        self, df: DataFrame, folder: str, num_partitions: int, **options
    ) -> StreamingQuery:
        """Start or restart the query with ``num_partitions`` state partitions, which must match any existing checkpoint."""
        spark = df.sparkSession
        query_dir = Folder(qualify(spark, folder))
        checkpoint_partitions = get_state_partition_count(spark, f"{folder}/checkpoint")
        if checkpoint_partitions not in (None, num_partitions):
            raise ValueError(
                f"{folder} splits its state {checkpoint_partitions} ways; seed a new folder from it to change that"
            )
        values_df = df.select(
            *self.keys,
            *[
                value.cast("long").alias(name)
                for name, (_, value) in self.totals.items()
            ],
        )
        if query_dir.exists(SEED_FILE):
            seed_path = f"{query_dir.uri}/{query_dir.read_json(SEED_FILE)['table']}"
            values_df = values_df.union(
                spark.readStream.schema(values_df.schema).parquet(seed_path)
            )
        aggregates = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in self.totals.items()
        ]
        totals_df = values_df.groupBy(*self.keys).agg(*aggregates)
        paths = (f"{folder}/totals", f"{folder}/checkpoint")
        with forced_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return write_stream_audited(
                totals_df, *paths, "update", keys=self.keys, **options
            )

    def read_state(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the totals of the last committed epoch from the checkpoint, using one task per state partition."""
        state_df = spark.read.format("statestore").load(
            _get_state_reader_path(spark, f"{folder}/checkpoint")
        )
        fields = ", ".join(f"`{name}`: BIGINT" for name in self.totals)
        return state_df.select(
            "key.*", F.col("value").cast(f"STRUCT<{fields}>").alias("_totals")
        ).select(*self.keys, "_totals.*")

    def seed(self, folder: str, state_df: DataFrame) -> None:
        """Save ``state_df``, which holds the keys and totals, as the initial state of the query in ``folder``.

        The write is atomic and idempotent, so it is safe to call this before every start.
        """
        query_dir = Folder(qualify(state_df.sparkSession, folder))
        if query_dir.exists(SEED_FILE):
            return
        if query_dir.exists("checkpoint"):
            raise ValueError(
                f"The query in {folder} has already started without a seed"
            )
        table_name = f"seed-{uuid.uuid4().hex}"
        total_columns = [F.col(name).cast("long") for name in self.totals]
        write_working_table(
            state_df.select(*self.keys, *total_columns), f"{query_dir.uri}/{table_name}"
        )
        query_dir.claim_json(SEED_FILE, {"table": table_name})


def get_state_partition_count(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the number of state partitions in a checkpoint, or None if it has no commits."""
    if not Folder(_get_state_reader_path(spark, checkpoint)).names("commits"):
        return None
    return (
        spark.read.format("state-metadata")
        .load(checkpoint)
        .agg(F.max("numPartitions"))
        .first()[0]
    )


def _get_state_reader_path(spark: SparkSession, checkpoint: str) -> str:
    """Qualify the path, rejecting any that needs escaping: Spark's state reader would escape it twice and not find it."""
    resolved = qualify(spark, checkpoint)
    if "%" in hadoop_path(spark, resolved)[1].toUri().toString():
        raise ValueError(
            f"Spark cannot read state from a path with spaces or other escaped characters: {resolved}"
        )
    return resolved
