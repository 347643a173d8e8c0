"""Test that a write task's memory usage stays bounded regardless of output file size."""

from __future__ import annotations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablefeed.operators.feeds import load_increment
from tablefeed.sinks.writing import compact, write_audited, write_epoch
from tablefeed.streaming.control import drain
from tablefeed.streaming.following import follow_folder

MB = 1 << 20


def create_wide_records_df(spark: SparkSession) -> DataFrame:
    """Create a single-partition DataFrame of about 40 MB."""
    record_id_exprs = "1L AS feed_id", "1 AS source_partition", "id AS row_offset"
    return spark.range(0, 100_000, 1, 1).selectExpr(
        *record_id_exprs, "repeat('x', 400) AS string_value"
    )


def get_row_group_sizes(folder: str) -> list[int]:
    """Return the row count of each Parquet row group, i.e. how many rows a writer buffered at once."""
    footers = [
        pq.read_metadata(file) for file in Path(folder, "data").rglob("*.parquet")
    ]
    return [
        footer.row_group(index).num_rows
        for footer in footers
        for index in range(footer.num_row_groups)
    ]


def test_large_incremental_load_writes_bounded_row_groups(spark, configure, folder):
    configure({"spark.sql.shuffle.partitions": "1"})
    load_increment(create_wide_records_df(spark), f"{folder}/table", f"{folder}/marks")
    sizes = get_row_group_sizes(f"{folder}/table")
    assert sum(sizes) == 100_000 and max(sizes) <= 30_000


def test_large_commit_has_bounded_row_groups_when_written_compacted_and_streamed(
    spark, folder
):
    def copy_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        write_epoch(batch_df, f"{folder}/copy", job_id, epoch_id)

    write_audited(create_wide_records_df(spark), f"{folder}/table")
    compact(spark, f"{folder}/table")
    drain(follow_folder(spark, f"{folder}/table", f"{folder}/checkpoint", copy_batch))
    source_sizes = get_row_group_sizes(f"{folder}/table")
    copy_sizes = get_row_group_sizes(f"{folder}/copy")
    assert (sum(source_sizes), sum(copy_sizes)) == (200_000, 100_000) and max(
        source_sizes + copy_sizes
    ) <= 30_000
