"""Operators that parse streaming offset logs and determine what each stream has read.

An entry records an epoch's end offset, either as a scalar for all partitions, ``{"rowNum":5}``, or as
a per-partition vector, ``{"partitionOffsets":[{"partition":1,"offset":5}]}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablefeed.functions.arrays import max_struct_per_key
from tablefeed.functions.strict_json import with_json_object
from tablefeed.operators.file_index import Log, as_log
from tablefeed.operators.offsets import (
    explode_partitions,
    last_offsets,
    with_start_offset,
)
from tablefeed.plans import lookup, with_preceding
from tablefeed.session import qualify
from tablefeed.sinks.storage import Folder
from tablefeed.sinks.writing import write_audited
from tablefeed.tables import EPOCH_COLUMNS, PARTITION_COLUMNS

SCALAR_OFFSET_SCHEMA = StructType().add("rowNum", "long")
VECTOR_OFFSET_SCHEMA = StructType().add(
    "partitionOffsets",
    ArrayType(StructType().add("partition", "integer").add("offset", "long")),
)


def read_checkpoint(
    spark: SparkSession, checkpoint_path: str, source_index: int = 0
) -> DataFrame:
    """Read one source's entries from a Spark checkpoint directory, using the checkpoint_log schema."""
    folder = Folder(qualify(spark, checkpoint_path))

    def read_log_files(directory: str) -> DataFrame:
        paths = [f"{folder.uri}/{directory}"] if folder.names(directory) else []
        return spark.read.text(paths, wholetext=True).select(
            F.col("_metadata.file_name").cast("long").alias("epoch_id"),
            F.split("value", "\n").alias("lines"),
        )

    commits = read_log_files("commits").select(
        "epoch_id", F.lit(True).alias("is_committed")
    )
    batch_timestamp_ms = F.get_json_object(
        F.get("lines", 1), "$.batchTimestampMs"
    ).cast("long")
    return (
        read_log_files("offsets")
        .join(commits, "epoch_id", "left")
        .select(
            F.lit(folder.read_json("metadata")["id"]).alias("job_id"),
            "epoch_id",
            F.timestamp_millis(batch_timestamp_ms).alias("logged_at"),
            F.get("lines", 2 + source_index).alias("offset_json"),
            F.col("is_committed").isNotNull().alias("is_committed"),
        )
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add offset_form (scalar, vector or unreadable), and row_num for a scalar or members for a vector.

    ``members`` maps partition to offset, keeping the highest offset if a partition is listed more than once.
    """

    offset_json = F.col("offset_json")
    row_num = F.col("_scalar.rowNum")
    partition_offsets = F.col("_vector.partitionOffsets")
    parsed = with_json_object(entries, "_scalar", offset_json, SCALAR_OFFSET_SCHEMA)
    parsed = with_json_object(
        parsed, "_vector", F.when(row_num.isNull(), offset_json), VECTOR_OFFSET_SCHEMA
    )
    is_vector = F.forall(
        partition_offsets,
        lambda member: member["partition"].isNotNull() & member["offset"].isNotNull(),
    )
    return parsed.select(
        *entries.columns,
        F.when(row_num.isNotNull(), "scalar")
        .when(is_vector, "vector")
        .otherwise("unreadable")
        .alias("offset_form"),
        row_num.alias("row_num"),
        F.when(
            is_vector,
            F.map_from_entries(max_struct_per_key(partition_offsets, "partition")),
        ).alias("members"),
    )


def decode_entries(log: DataFrame) -> DataFrame:
    """Return one row per entry and listed partition, with a null partition if the entry lists none."""
    entries = parse_entries(
        log.select(*EPOCH_COLUMNS, "offset_json", "is_committed").distinct()
    )
    return entries.select(
        "*", F.explode_outer("members").alias("source_partition", "member_offset")
    ).select(
        *EPOCH_COLUMNS,
        "source_partition",
        "offset_form",
        F.coalesce("row_num", "member_offset").alias("end_offset"),
        "is_committed",
    )


def quarantine_unreadable(log: DataFrame, path: str) -> None:
    """Write the entries that cannot be read, with their raw text, to the audited folder at ``path``."""
    unreadable = parse_entries(log).filter(F.col("offset_form") == "unreadable")
    write_audited(unreadable.select(*log.columns).distinct(), path, "overwrite")


def find_offset_regressions(log: DataFrame) -> DataFrame:
    """Return offsets lower than the previously logged offset, which cause a stream to reprocess rows."""
    offsets = decode_entries(log).filter(F.col("end_offset").isNotNull())
    aggregates = {"previous": (F.max, F.struct("epoch_id", "end_offset"))}
    end_offset = F.col("end_offset")
    previous_offset = F.col("previous.end_offset")
    return (
        with_preceding(
            offsets, ["job_id", "source_partition"], F.col("epoch_id"), aggregates
        )
        .filter(end_offset < previous_offset)
        .select(
            *EPOCH_COLUMNS,
            "source_partition",
            end_offset,
            F.col("previous.epoch_id").alias("previous_epoch"),
            previous_offset.alias("previous_offset"),
            (previous_offset - end_offset).alias("rewound_by"),
        )
    )


def get_resume_offsets(jobs: DataFrame, feeds: DataFrame, log: DataFrame) -> DataFrame:
    """Return the resume offset per stream and declared partition, and the end offset of any epoch to replay."""
    streams = lookup(
        _get_latest_stream_entries(jobs, log),
        feeds.select("feed_id", "partition_count", "start_offset"),
        ["feed_id"],
    )
    return explode_partitions(streams).select(
        "job_id",
        "source_partition",
        F.col("committed.epoch_id").alias("resume_epoch"),
        F.coalesce(_partition_offset("committed"), "start_offset").alias(
            "resume_offset"
        ),
        F.when(~F.col("newest.is_committed"), _partition_offset("newest")).alias(
            "replay_to"
        ),
    )


def read_since_checkpoint(
    jobs: DataFrame, log: DataFrame, feeds: DataFrame, records: Log
) -> DataFrame:
    """Read the unprocessed records after each stream's last committed offset."""
    record_log = as_log(records)
    streams = with_start_offset(_get_latest_stream_entries(jobs, log), feeds)
    # A partition missing from the offset vector is read from its feed's start offset.
    range_start = F.coalesce(_partition_offset("committed"), "start_offset").alias(
        "range_start"
    )
    end_offsets = last_offsets(record_log.last_offsets(), "range_end")
    ranges = lookup(streams, end_offsets, ["feed_id"]).select(
        "job_id", *PARTITION_COLUMNS, range_start, "range_end"
    )
    return record_log.read_ranges(
        ranges, PARTITION_COLUMNS, "record_key", "string_value"
    ).select(
        "job_id",
        "source_partition",
        "row_offset",
        "feed_id",
        "record_key",
        "string_value",
    )


def audit_checkpoint(
    log: DataFrame, partition_count: int, start_offset: int = 0
) -> DataFrame:
    """Report the end offset per logged epoch and partition, whether it regressed, and the stream's resume offset."""
    feed_columns = {
        "partition_count": F.lit(partition_count),
        "start_offset": F.lit(start_offset).cast("long"),
    }
    streams = log.select(
        "job_id", F.col("job_id").alias("feed_id"), F.lit("stream").alias("job_kind")
    ).distinct()
    resume_offsets = get_resume_offsets(streams, streams.withColumns(feed_columns), log)
    entries = parse_entries(log).select(
        *EPOCH_COLUMNS, "is_committed", F.struct("row_num", "members").alias("entry")
    )
    end_offsets = (
        lookup(entries, resume_offsets, ["job_id"])
        .withColumn("end_offset", _partition_offset("entry"))
        .drop("entry")
    )
    aggregates = {
        "previous": (
            F.max,
            F.when(F.col("end_offset").isNotNull(), F.struct("epoch_id", "end_offset")),
        )
    }
    is_rewind = F.coalesce(
        F.col("end_offset") < F.col("previous.end_offset"), F.lit(False)
    )
    return with_preceding(
        end_offsets, ["job_id", "source_partition"], F.col("epoch_id"), aggregates
    ).select(
        "epoch_id",
        "source_partition",
        "end_offset",
        "is_committed",
        is_rewind.alias("is_rewind"),
        "resume_epoch",
        "resume_offset",
        "replay_to",
        "job_id",
    )


def replay_epochs(
    jobs: DataFrame, log: DataFrame, feeds: DataFrame, records: Log
) -> DataFrame:
    """Return the exact input of every logged micro-batch epoch: the records since the previous entry."""
    scalars = with_json_object(
        log, "scalar", F.col("offset_json"), SCALAR_OFFSET_SCHEMA
    )
    end_offsets = (
        scalars.select(*EPOCH_COLUMNS, F.col("scalar.rowNum").alias("row_num"))
        .dropna()
        .distinct()
    )
    aggregates = {"previous": (F.max, F.struct("epoch_id", "row_num"))}
    epochs = with_preceding(end_offsets, ["job_id"], F.col("epoch_id"), aggregates)
    ranges = lookup(
        epochs, with_start_offset(jobs.select("job_id", "feed_id"), feeds), ["job_id"]
    ).select(
        *EPOCH_COLUMNS,
        "feed_id",
        F.coalesce("previous.row_num", "start_offset").alias("range_start"),
        F.col("row_num").alias("range_end"),
    )
    return (
        as_log(records)
        .read_ranges(ranges, ["feed_id"], "string_value")
        .select(
            *EPOCH_COLUMNS,
            "source_partition",
            "row_offset",
            "range_start",
            "range_end",
            "string_value",
        )
    )


def _get_latest_stream_entries(jobs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each streaming job with its latest valid entry and its latest committed one."""
    entry = F.struct("epoch_id", "is_committed", "row_num", "members")
    latest_entries = (
        parse_entries(log)
        .filter(F.col("offset_form") != "unreadable")
        .groupBy("job_id")
        .agg(
            F.max_by(entry, "epoch_id").alias("newest"),
            F.max_by(entry, F.when(F.col("is_committed"), F.col("epoch_id"))).alias(
                "committed"
            ),
        )
    )
    return (
        jobs.filter(F.col("job_kind") != "batch")
        .select("job_id", "feed_id")
        .join(latest_entries, "job_id", "left")
    )


def _partition_offset(entry_column: str) -> Column:
    return F.coalesce(
        f"{entry_column}.row_num",
        F.try_element_at(f"{entry_column}.members", "source_partition"),
    )
