"""Test running totals migrated to a new state partition count against a batch aggregation of all rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablefeed import read_committed
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.streaming.replay import run_replay
from tablefeed.streaming.totals import RunningTotals, get_state_partition_count
from tests.support import create_replay, to_multiset


def create_keyed_df(spark, start: int, end: int, num_keys: int):
    return spark.range(start, end, 1, 1).withColumn(
        "key", F.nullif(F.col("id") % num_keys, F.lit(0)).cast("string")
    )


def test_seeded_query_matches_batch_aggregation_and_preserves_old_checkpoint(
    spark, tmp_path
):
    value_col, folder = F.col("id"), str(tmp_path)
    totals = RunningTotals(
        ["key"],
        {
            "rows": (F.sum, F.lit(1)),
            "sum": (F.sum, value_col),
            "low": (F.min, value_col),
        },
    )
    committed_batches = [
        create_keyed_df(spark, 0, 50, 20),
        create_keyed_df(spark, 50, 60, 3),
    ]
    uncommitted_df = create_keyed_df(spark, 60, 70, 5)
    old_path = f"{folder}/old"
    new_path = f"{folder}/new"
    replay = create_replay(*committed_batches, uncommitted_df)
    with planned_failure():
        faulty_sink = register_faulty_sink(spark, Fault(epoch_id=2, before_commit=True))
        run_replay(
            [replay], [totals.start(replay.stream, old_path, 2, sink=faulty_sink)]
        )

    def read_checkpoint_files() -> dict:
        """Read the old checkpoint's files, excluding snapshots, which Spark may build from changelogs at any time."""
        files = (
            file
            for file in Path(old_path, "checkpoint").rglob("*")
            if file.suffix in ("", ".changelog")
        )
        return {file: file.read_bytes() for file in files if file.is_file()}

    checkpoint_before = read_checkpoint_files()
    remaining_batches = [uncommitted_df, create_keyed_df(spark, 125, 130, 100)]
    replay = create_replay(*remaining_batches)
    for _ in remaining_batches:
        totals.seed(new_path, totals.read_state(spark, old_path))
        run_replay([replay], [totals.start(replay.stream, new_path, 5)], 1)

    all_rows_df = (
        committed_batches[0]
        .union(committed_batches[1])
        .union(remaining_batches[0])
        .union(remaining_batches[1])
    )
    expected = to_multiset(
        all_rows_df.groupBy("key").agg(F.count("*"), F.sum("id"), F.min("id"))
    )
    assert (
        to_multiset(totals.read_state(spark, new_path))
        == to_multiset(read_committed(spark, f"{new_path}/totals"))
        == expected
    )
    assert [
        get_state_partition_count(spark, f"{path}/checkpoint")
        for path in (old_path, new_path, folder)
    ] == [2, 5, None]
    assert (
        read_checkpoint_files() == checkpoint_before
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )

    with pytest.raises(ValueError, match="splits its state 2 ways"):
        totals.start(replay.stream, old_path, 5)
    with pytest.raises(ValueError, match="path with spaces"):
        totals.start(replay.stream, f"{folder}/could never move", 5)
    with pytest.raises(ValueError, match="already started"):
        totals.seed(old_path, totals.read_state(spark, new_path))
