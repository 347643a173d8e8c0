"""Jobs that run the row sources. Each takes a SparkSession and the input data directory.

The generator sources are sized to match the stored logs, so each run simulates the real data volume.
Output is written under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators.checkpoints import audit_checkpoint, read_checkpoint
from tablefeed.plans import lookup, materialize, union_all
from tablefeed.registry import register
from tablefeed.session import new_scratch_path
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.reading import (
    open_ledger,
    read_committed,
    read_decisions,
    read_receipts,
)
from tablefeed.sinks.writing import write_audited, write_stream_audited
from tablefeed.sources import requests
from tablefeed.sources.options import DEFAULTS, ROW_INTERVAL_MS
from tablefeed.sources.readers import batch_rows, microbatch_rows, paced_rows
from tablefeed.streaming.control import drain, run_to_offset
from tablefeed.tables import EPOCH_COLUMNS, PARTITION_COLUMNS, load, get_task_count

POSITION_COLUMNS = ["source_partition", "row_offset"]
TRIGGER_INTERVAL = "1 second"
PACED_TIMEOUT_SECONDS = 600


def source_options_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source request's resolved options or its first validation error."""
    return requests.resolve_options(load(spark, data_dir, "source_requests")).select(
        "request_id",
        "problem",
        "partition_count",
        "rows_per_partition",
        "start_offset",
        "end_offset",
    )


def batch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rows for all valid batch requests."""
    return requests.generate_batch_rows(load(spark, data_dir, "source_requests"))


def microbatch_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rows for all valid micro-batch requests, including each row's epoch ID."""
    return requests.generate_microbatch_rows(load(spark, data_dir, "source_requests"))


def continuous_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rows for all valid continuous requests, including each row's scheduled emit time."""
    return requests.generate_continuous_rows(load(spark, data_dir, "source_requests"))


def batch_generate_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch source through SQL. Option names are case-insensitive and unknown options are ignored."""
    register(spark)
    options = _get_options_for_log_size(spark, data_dir, min_partitions=3)
    view_name = _unique_name()
    spark.sql(
        f"""CREATE TEMPORARY VIEW {view_name} USING rowgen
            OPTIONS (PARTITIONS '{options["partitions"]}', rowsPerPartition '{options["rowsperpartition"]}', colour 'blue')"""
    )
    return _read_and_drop_view(spark, view_name)


def batch_source_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch source to a new table, append it again, and read back both writes."""
    source_df = batch_rows(
        spark, **_get_options_for_log_size(spark, data_dir, min_partitions=5)
    )
    table_path = new_scratch_path(spark, "generated")
    write_audited(source_df, table_path)
    write_audited(source_df, table_path, "append")
    write_modes_df = read_decisions(spark, table_path).select("job_id", "write_mode")
    return lookup(
        read_committed(spark, table_path, provenance=True), write_modes_df, ["job_id"]
    ).select("write_mode", "string_value", "partition_id", "job_id", "attempt_number")


def microbatch_trigger_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a single trigger of the micro-batch source to a table and read it back."""
    stream_df = microbatch_rows(
        spark, **_get_options_for_log_size(spark, data_dir, min_partitions=5)
    )
    paths = _new_stream_paths(spark)
    write_stream_audited(stream_df, *paths, once=True).awaitTermination()
    return read_committed(spark, paths[0])


def microbatch_source_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit four epochs of the micro-batch source, one per second, and read the rows back with their provenance."""
    options = _get_options_for_log_size(spark, data_dir, min_partitions=3, epochs=4)
    paths = _new_stream_paths(spark)
    query = write_stream_audited(
        microbatch_rows(spark, **options, maxEpochs=4),
        *paths,
        processingTime=TRIGGER_INTERVAL,
    )
    run_to_offset(
        query,
        lambda end_offset: end_offset["rowNum"] == 4 * options["rowsperpartition"],
    )
    return read_committed(spark, paths[0], provenance=True).select(
        "string_value", "epoch_id", "partition_id", "job_id", "attempt_number"
    )


def microbatch_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit two epochs, restart from the checkpoint and commit two more, tagging each row with its run number."""
    options = _get_options_for_log_size(spark, data_dir, min_partitions=3, epochs=4)
    paths = _new_stream_paths(spark)
    for run_no in (1, 2):
        stream_df = microbatch_rows(
            spark, **options, maxEpochs=2 * run_no, withOffsets=True
        )
        drain(
            write_stream_audited(stream_df.withColumn("run_no", F.lit(run_no)), *paths)
        )
    return read_committed(spark, paths[0], provenance=True).select(
        *POSITION_COLUMNS, "epoch_id", "run_no", "string_value"
    )


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the micro-batch source into the built-in Parquet sink, with one trigger per run like a scheduled job."""
    options, (table_path, checkpoint_path) = _get_options_for_log_size(
        spark, data_dir, min_partitions=3, epochs=2
    ), _new_stream_paths(spark)
    writer = microbatch_rows(spark, **options, withOffsets=True).writeStream.option(
        "checkpointLocation", checkpoint_path
    )
    for _ in range(2):
        writer.trigger(once=True).start(table_path, format="parquet").awaitTermination()
    return spark.read.parquet(table_path).select(*POSITION_COLUMNS, "string_value")


def stream_sink_epoch_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure in the second of three epochs, restart, and summarize the visible rows per sink decision."""
    options = _get_options_for_log_size(spark, data_dir, min_partitions=3, epochs=3)
    paths = _new_stream_paths(spark)
    stream_df = microbatch_rows(spark, **options, maxEpochs=3, withOffsets=True)
    with planned_failure():
        drain(
            write_stream_audited(
                stream_df, *paths, sink=register_faulty_sink(spark, Fault(epoch_id=1))
            )
        )
    drain(write_stream_audited(stream_df, *paths))
    committed_stats_df = (
        read_committed(spark, paths[0], provenance=True)
        .groupBy("epoch_id", F.lit("committed").alias("decision"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_offset").alias("first_offset"),
            F.max("row_offset").alias("last_offset"),
        )
    )
    decisions_df = (
        read_decisions(spark, paths[0]).select("epoch_id", "decision").distinct()
    )
    return decisions_df.join(
        committed_stats_df, ["epoch_id", "decision"], "left"
    ).fillna({"row_count": 0})


def checkpoint_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure in the third of four epochs and restart, auditing the checkpoint directory after each run."""
    options = _get_options_for_log_size(spark, data_dir, min_partitions=3, epochs=4)
    paths = _new_stream_paths(spark)
    stream_df = microbatch_rows(spark, **options, maxEpochs=4)
    with planned_failure():
        drain(
            write_stream_audited(
                stream_df, *paths, sink=register_faulty_sink(spark, Fault(epoch_id=2))
            )
        )
    # Materialize the first run's entries before the restart modifies the checkpoint directory.
    snapshots = [materialize(read_checkpoint(spark, paths[1]))]
    drain(write_stream_audited(stream_df, *paths))
    snapshots.append(read_checkpoint(spark, paths[1]))
    return union_all(
        audit_checkpoint(snapshot_df, options["partitions"]).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, snapshot_df in enumerate(snapshots, start=1)
    )


def continuous_source_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rate-limited source for ten offsets in two partitions, starting from the stored logs' record count."""
    start = _count_log_records(spark, data_dir)
    paths = _new_stream_paths(spark)
    _run_paced_source(
        spark, paths, partitions=2, start=start, end=start + 10, stop_at=start + 10
    )
    return read_committed(spark, paths[0]).select(*POSITION_COLUMNS, "string_value")


def continuous_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the continuous source once its first rows are committed, then resume to complete all twenty offsets."""
    start = _count_log_records(spark, data_dir)
    paths = _new_stream_paths(spark)
    for stop_at in (start + 1, start + 20):
        _run_paced_source(
            spark, paths, partitions=2, start=start, end=start + 20, stop_at=stop_at
        )
    return read_committed(spark, paths[0]).select(*POSITION_COLUMNS, "string_value")


def continuous_trigger_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the largest feed by ten offsets, one trigger per run like a scheduled job, until a run adds no rows."""
    options = _get_largest_feed_options(spark, data_dir)
    paths = _new_stream_paths(spark)
    if not options:
        return spark.createDataFrame(
            [],
            "source_partition INT, row_offset BIGINT, string_value STRING, run_no INT",
        )
    stream_df = paced_rows(
        spark, **options, end=options["start"] + 10, withOffsets=True
    )
    for run_no in itertools.count(1):
        write_stream_audited(
            stream_df.withColumn("run_no", F.lit(run_no)), *paths, once=True
        ).awaitTermination()
        if open_ledger(spark, paths[0]).next_id() < run_no:
            return read_committed(spark, paths[0]).select(
                *POSITION_COLUMNS, "string_value", "run_no"
            )


def continuous_epoch_commits(
    spark: SparkSession, data_dir: str, seconds: float = 3
) -> DataFrame:
    """Extend the largest feed and return each committed epoch's sink receipts with its checkpointed offset vector."""
    paths = _run_for_duration(spark, data_dir, seconds)
    checkpoint_df = read_checkpoint(spark, paths[1])
    receipts_df = lookup(
        read_receipts(spark, paths[0]).filter(F.col("decision") == "committed"),
        checkpoint_df,
        EPOCH_COLUMNS,
    )
    return receipts_df.select(
        *EPOCH_COLUMNS,
        "partition_id",
        "attempt_number",
        "row_count",
        "decision",
        "offset_json",
    )


def continuous_feed_extension(
    spark: SparkSession, data_dir: str, seconds: float = 5
) -> DataFrame:
    """Extend the largest feed with the continuous source for ``seconds``, then return the committed rows."""
    table_path, _ = _run_for_duration(spark, data_dir, seconds)
    return read_committed(spark, table_path, provenance=True).select(
        *POSITION_COLUMNS, "string_value", "epoch_id"
    )


def _get_largest_feed_options(
    spark: SparkSession, data_dir: str
) -> dict[str, int] | None:
    """Return the partition count and maximum offset of the feed with the most rows, if any, as source options."""
    partition_stats_df = (
        load(spark, data_dir, "feed_records")
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows"), F.max("row_offset").alias("last"))
    )
    feed_stats_df = partition_stats_df.groupBy("feed_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("partitions"),
        F.max("last").alias("start"),
    )
    largest_feed = feed_stats_df.orderBy(F.desc("rows"), "feed_id").first()
    return largest_feed and {
        "partitions": largest_feed.partitions,
        "start": largest_feed.start,
    }


def _run_for_duration(
    spark: SparkSession, data_dir: str, seconds: float
) -> tuple[str, str]:
    """Run until the first epoch after ``seconds`` on the source's clock, using default options if there is no feed."""
    options = _get_largest_feed_options(spark, data_dir) or {
        name: DEFAULTS[name] for name in ("partitions", "start")
    }
    start = options["start"]
    paths = _new_stream_paths(spark)
    num_offsets = max(1, int(seconds * 1000 / ROW_INTERVAL_MS))
    _run_paced_source(
        spark,
        paths,
        start + num_offsets,
        **options,
        end=start + max(num_offsets, DEFAULTS["end"]),
    )
    return paths


def _count_log_records(spark: SparkSession, data_dir: str) -> int:
    return load(spark, data_dir, "feed_records").count()


def _get_options_for_log_size(
    spark: SparkSession, data_dir: str, min_partitions: int, epochs: int = 1
) -> dict[str, int]:
    """Return source options that generate at least the stored logs' row count over ``epochs`` reads."""
    row_count = _count_log_records(spark, data_dir)
    num_partitions = get_task_count(row_count, min_partitions)
    return {
        "partitions": num_partitions,
        "rowsperpartition": max(1, -(-row_count // (num_partitions * epochs))),
    }


def _run_paced_source(
    spark: SparkSession, paths: tuple[str, str], stop_at: int, **options: int
) -> None:
    """Write the continuous source to the sink until every partition's checkpointed offset is at least ``stop_at``."""

    def has_reached_target(offset_vector: dict) -> bool:
        return all(
            partition["offset"] >= stop_at
            for partition in offset_vector["partitionOffsets"]
        )

    query = write_stream_audited(
        paced_rows(spark, **options, withOffsets=True),
        *paths,
        processingTime=TRIGGER_INTERVAL,
    )
    run_to_offset(query, has_reached_target, PACED_TIMEOUT_SECONDS)


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return a new table path and checkpoint path."""
    run_dir = new_scratch_path(spark, "source-run")
    return f"{run_dir}/table", f"{run_dir}/checkpoint"


def _unique_name() -> str:
    return f"source_rows_{uuid.uuid4().hex}"


def _read_and_drop_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Return a temporary view as a DataFrame and drop the view from the session."""
    df = spark.sql(f"SELECT * FROM {view_name}")
    spark.catalog.dropTempView(view_name)
    return df
