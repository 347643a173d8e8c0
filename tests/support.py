"""Helpers for comparing Spark results with reference SQL and building small test tables."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablefeed.plans import union_all
from tablefeed.streaming.replay import Replay
from tablefeed.tables import SCHEMAS

OMITTED_COLUMNS_PREFIX = "-- Leaves out"


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``input_dir``."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return conn


def assert_matches(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that ``result_df`` and ``sql`` give the same rows (including duplicates), column names and types.

    If ``sql`` starts with ``OMITTED_COLUMNS_PREFIX``, only the columns it returns are compared.
    """
    with connect(input_dir) as conn:
        conn.register("result", result_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        expected, actual = conn.table("expected"), conn.table("result")
        if sql.startswith(OMITTED_COLUMNS_PREFIX):
            actual = actual.select(*expected.columns)
        assert actual.columns == expected.columns
        assert list(map(str, actual.types)) == list(map(str, expected.types))
        missing = expected.except_(actual).limit(5).fetchall()
        extra = actual.except_(expected).limit(5).fetchall()
        assert not missing and not extra, f"missing {missing}, extra {extra}"


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on a fixed test date."""
    return datetime(2025, 3, 10, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def records(
    spark: SparkSession, offsets: Iterable[int], partition: int = 1
) -> DataFrame:
    """Create records for one partition of feed 1, each with an append time of ``at(offset)``."""
    rows = [
        (1, partition, offset, at(offset), None, None, f"value {offset}")
        for offset in offsets
    ]
    return table(spark, "feed_records", rows)


def write_log_file(
    path: Path, positions: list[tuple], without: str | None = None, **options
) -> None:
    """Write a Parquet file with one record per (feed, partition, offset), optionally dropping column ``without``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["feed_records"]))
    rows = [
        dict(zip(schema.names, (*position, at(0), None, None, "value")))
        for position in positions
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema).drop_columns(without or []), path, **options
    )


def create_replay(*batches: DataFrame) -> Replay:
    """Create a replay that delivers the given DataFrames as successive batches."""
    combined_df = union_all(
        df.withColumn("turn", F.lit(batch_index))
        for batch_index, df in enumerate(batches)
    )
    replay = Replay(combined_df, F.col("turn"))
    replay.stream = replay.stream.drop("turn")
    return replay


def column(df: DataFrame, name: str) -> list:
    """Collect the values of column ``name`` in ascending order."""
    return sorted(row[0] for row in df.select(name).collect())
