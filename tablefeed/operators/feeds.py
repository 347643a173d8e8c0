"""Ingest, parse and repartition stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.integers import integer_divide
from tablefeed.functions.strict_json import with_json_object
from tablefeed.operators.marks import read_after_marks
from tablefeed.operators.offsets import (
    DEFAULT_STEP,
    deduplicate_records,
    last_offsets,
    build_offset_bitmaps,
)
from tablefeed.plans import lookup, materialize, with_position
from tablefeed.sinks.reading import open_ledger, read_committed, read_epochs
from tablefeed.sinks.writing import upsert_epoch, write_audited
from tablefeed.tables import PARTITION_COLUMNS, RECORD_ID_COLUMNS

LOAD_JOB_ID = "load"


def parse_payloads(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON in string_value, adding is_valid and one column per field of ``schema``.

    A payload is valid if it is a single JSON object whose fields are each absent, null or of the declared
    type; quoted numbers are not coerced. All fields of an invalid payload are null.
    """
    parsed = with_json_object(records, "_payload", F.col("string_value"), schema)
    return parsed.select(
        *records.columns, F.col("_payload").isNotNull().alias("is_valid"), "_payload.*"
    )


def read_with_schema(
    records: DataFrame, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Parse each distinct record's payload once, writing invalid payloads unchanged to ``quarantine_path``."""
    parsed = parse_payloads(deduplicate_records(records, "string_value"), schema)
    materialized = materialize(
        parsed.withColumn(
            "string_value", F.when(~F.col("is_valid"), F.col("string_value"))
        )
    )
    write_audited(
        materialized.filter(~F.col("is_valid")).select(
            *RECORD_ID_COLUMNS, "string_value"
        ),
        quarantine_path,
        "overwrite",
    )
    return materialized.drop("string_value")


def plan_microbatches(feeds: DataFrame, records: DataFrame) -> DataFrame:
    """Split each declared feed into fixed-size micro-batch offset ranges and return counts for the non-empty ones."""
    start = F.col("start_offset")
    step = F.col("step")
    epoch = F.col("epoch_id")
    feed_configs = feeds.select(
        "feed_id",
        start,
        F.coalesce("rows_per_partition", F.lit(DEFAULT_STEP)).alias("step"),
    )
    batched_records = (
        lookup(records, feed_configs.filter(step > 0), ["feed_id"])
        .filter(F.col("row_offset") > start)
        .withColumn("epoch_id", integer_divide(F.col("row_offset") - 1 - start, step))
        .withColumns(
            {
                "range_start": start + epoch * step,
                "range_end": start + (epoch + 1) * step,
            }
        )
    )
    batch_columns = ["epoch_id", "range_start", "range_end"]
    return (
        build_offset_bitmaps(batched_records, *batch_columns)
        .groupBy("feed_id", *batch_columns)
        .agg(
            F.sum(F.bit_count("bits")).alias("record_count"),
            F.count_distinct("source_partition").alias("partitions_with_rows"),
        )
    )


def validate_records(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each record's validation status as verdict: unknown_feed, bad_partition, before_start or accepted."""
    status = (
        F.when(F.col("partition_count").isNull(), "unknown_feed")
        .when(
            ~F.col("source_partition").between(1, F.col("partition_count")),
            "bad_partition",
        )
        .when(F.col("row_offset") <= F.col("start_offset"), "before_start")
        .otherwise("accepted")
    )
    feed_configs = feeds.select("feed_id", "partition_count", "start_offset")
    return lookup(records, feed_configs, ["feed_id"], "left").select(
        *records.columns, status.alias("verdict")
    )


def filter_new_records(records: DataFrame, path: str) -> DataFrame:
    """Each record once, unless the audited folder at ``path`` has it already.

    Copies share their appended_at, so only stored rows within the time span of ``records`` are
    compared, and Parquet statistics skip the rest of the folder.
    """
    spark = records.sparkSession
    if not open_ledger(spark, path).has_commits():
        return records.distinct()
    micros = F.unix_micros("appended_at")
    time_bounds = records.agg(F.min(micros), F.max(micros)).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in time_bounds
    )
    existing = read_committed(spark, path).filter(
        F.col("appended_at").between(min_time, max_time)
    )
    return (
        records.distinct()
        .join(existing.select(*RECORD_ID_COLUMNS), RECORD_ID_COLUMNS, "left_anti")
        .select(*records.columns)
    )


def ingest(
    records: DataFrame, feeds: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Idempotently append valid records to the table and invalid ones, with their verdict, to the quarantine."""
    validated = validate_records(records, feeds)
    is_accepted = F.col("verdict") == "accepted"
    write_audited(
        filter_new_records(validated.filter(is_accepted).drop("verdict"), table_path),
        table_path,
        "append",
    )
    write_audited(
        filter_new_records(validated.filter(~is_accepted), quarantine_path),
        quarantine_path,
        "append",
    )


def build_ingest_report(
    records: DataFrame, feeds: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Count stored records and dropped duplicates (input rows minus stored records) per feed and verdict."""
    spark = records.sparkSession
    group_keys = ["feed_id", "verdict"]
    accepted = read_committed(spark, table_path).select(
        "feed_id", F.lit("accepted").alias("verdict")
    )
    stored = accepted.union(
        read_committed(spark, quarantine_path).select(*group_keys)
    ).withColumn("is_stored", F.lit(True))
    incoming = validate_records(records, feeds).select(
        *group_keys, F.lit(False).alias("is_stored")
    )
    stored_count = F.count_if("is_stored")
    incoming_count = F.count_if(~F.col("is_stored"))
    counts = stored_count.alias("record_count"), (incoming_count - stored_count).alias(
        "copies_dropped"
    )
    return stored.union(incoming).groupBy(*group_keys).agg(*counts)


def repartition_feeds(records: DataFrame, partitions: int) -> DataFrame:
    """Assign each feed's records to partitions round-robin, oldest first, adding new_partition and new_offset."""
    position = F.col("position")
    sort_keys = ["appended_at", "source_partition", "row_offset"]
    return with_position(records.distinct(), ["feed_id"], sort_keys, "position").select(
        *records.columns,
        (position % partitions + 1).cast("int").alias("new_partition"),
        (integer_divide(position, F.lit(partitions)) + 1).alias("new_offset"),
    )


def load_increment(records: DataFrame, table_path: str, watermarks_path: str) -> int:
    """Append the records above the stored high watermarks, advance the watermarks, and return the run number.

    Rows are tagged with that number as run_no. Watermarks are advanced from committed rows only, both before
    and after loading, so a run that failed between its two commits causes no duplicates.
    """
    spark = records.sparkSession

    def advance_watermarks() -> int:
        table_epoch, watermark_epoch = (
            open_ledger(spark, path).last_epoch(LOAD_JOB_ID)
            for path in (table_path, watermarks_path)
        )
        if table_epoch > watermark_epoch:
            watermarks = last_offsets(
                read_epochs(spark, table_path, LOAD_JOB_ID, watermark_epoch + 1),
                "mark_offset",
            )
            upsert_epoch(
                watermarks, watermarks_path, PARTITION_COLUMNS, LOAD_JOB_ID, table_epoch
            )
        return max(table_epoch, 0)

    run_no = advance_watermarks() + 1
    new_records = (
        read_after_marks(records, read_committed(spark, watermarks_path))
        if run_no > 1
        else records
    )
    rows = new_records.distinct().withColumn("run_no", F.lit(run_no))
    write_audited(rows, table_path, "append", job_id=LOAD_JOB_ID, epoch_id=run_no)
    return advance_watermarks()
