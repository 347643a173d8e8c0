"""Schemas, key columns and loaders for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.session import hadoop_path

PARTITION_COLUMNS = ["feed_id", "source_partition"]
RECORD_ID_COLUMNS = [*PARTITION_COLUMNS, "row_offset"]
KEY_COLUMNS = ["feed_id", "record_key"]
EPOCH_COLUMNS = ["job_id", "epoch_id"]
ATTEMPT_COLUMNS = [*EPOCH_COLUMNS, "partition_id", "attempt_number"]

ROWS_PER_TASK = 500_000
EPOCH_BYTES = 32 << 30

SCHEMAS = {
    "feeds": """
        feed_id BIGINT, feed_name STRING, partition_count INT, start_offset BIGINT,
        rows_per_partition INT""",
    "feed_records": """
        feed_id BIGINT, source_partition INT, row_offset BIGINT, appended_at TIMESTAMP,
        event_time TIMESTAMP, record_key STRING, string_value STRING""",
    "source_requests": """
        request_id BIGINT, source_kind STRING,
        option_list ARRAY<STRUCT<opt_key: STRING, opt_value: STRING>>, trigger_count INT, run_ms BIGINT""",
    "replay_requests": "replay_id BIGINT, feed_id BIGINT, start_offset BIGINT, end_offset BIGINT",
    "saved_marks": """
        reader_id BIGINT, feed_id BIGINT, source_partition INT, row_offset BIGINT, saved_at TIMESTAMP""",
    "write_jobs": """
        job_id STRING, job_kind STRING, feed_id BIGINT, input_path STRING, target_path STRING,
        write_mode STRING, trigger_ms INT, submitted_at TIMESTAMP, resumed_from STRING,
        declared_columns ARRAY<STRUCT<col_name: STRING, col_type: STRING>>""",
    "checkpoint_log": """
        job_id STRING, epoch_id BIGINT, logged_at TIMESTAMP, offset_json STRING, is_committed BOOLEAN""",
    "task_attempts": """
        job_id STRING, epoch_id BIGINT, partition_id INT, attempt_number INT, host_name STRING,
        input_rows BIGINT, input_bytes BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, outcome STRING""",
    "commit_log": """
        commit_id BIGINT, job_id STRING, epoch_id BIGINT, decision STRING, decided_at TIMESTAMP,
        task_count INT, receipts ARRAY<STRUCT<partition_id: INT, attempt_number: INT, row_count: BIGINT>>""",
    "staged_rows": """
        job_id STRING, epoch_id BIGINT, partition_id INT, attempt_number INT, source_partition INT,
        row_offset BIGINT, record_key STRING, string_value STRING""",
    "console_lines": "log_id BIGINT, line_no BIGINT, line_text STRING",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, epoch_bytes: int = EPOCH_BYTES
) -> DataFrame:
    """Stream a table's files in place, limiting each epoch to roughly ``epoch_bytes`` of on-disk data."""
    path = f"{data_dir}/{name}.parquet"
    file_system, location = hadoop_path(spark, path)
    if not file_system.getFileStatus(location).isDirectory():
        # The file stream source only accepts a single file if it is given as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(load(spark, data_dir, name).schema)
    return reader.option("maxBytesPerTrigger", epoch_bytes).parquet(path)


def split_by_offset(records: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a log by offset modulo ``num_splits``, so that each partition is spread across the splits."""
    return [
        records.filter(F.pmod("row_offset", F.lit(num_splits)) == remainder)
        for remainder in range(num_splits)
    ]


def build_payload_aggregates() -> list[Column]:
    """Build the aggregates row_count and value_bytes, the total UTF-8 size of string_value in a group."""
    return [
        F.count("*").alias("row_count"),
        F.sum(F.octet_length("string_value")).alias("value_bytes"),
    ]


def get_task_count(row_count: int, min_tasks: int) -> int:
    """Return the number of writers or source partitions to use for ``row_count`` rows."""
    return max(min_tasks, -(-row_count // ROWS_PER_TASK))
