"""Test streaming state stored as contiguous offset runs against a set-based reference implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablefeed import read_committed, read_epoch
from tablefeed.session import get_shared_path
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.storage import Folder
from tablefeed.streaming.monitors import read_contiguous_marks, start_contiguous_marks
from tablefeed.streaming.replay import run_replay
from tablefeed.streaming.routing import start_deduplication
from tablefeed.streaming.runs import (
    SEGMENT_BITS,
    merge_runs,
    read_runs,
    start_gap_monitor,
)
from tests.support import create_replay, at, to_multiset, column, table

SEGMENT_SIZE = 1 << SEGMENT_BITS
MINUTES_PER_DAY = 1440


def create_records_df(spark, rows: list[tuple]):
    """Create a feed_records DataFrame from (feed, partition, offset, timestamp) tuples."""
    return table(
        spark, "feed_records", [(*row, None, None, "") for row in rows]
    ).coalesce(1)


def dense(spark, offsets: range):
    position_exprs = "1L AS feed_id", "1 AS source_partition", "id AS row_offset"
    return (
        spark.range(offsets.start, offsets.stop)
        .selectExpr(*position_exprs)
        .withColumn("appended_at", F.lit(at(0)))
    )


def find_contiguous_runs(offsets: set[int]) -> list[tuple[int, int]]:
    return list(
        zip(
            *[
                sorted(offset for offset in offsets if offset + step not in offsets)
                for step in (-1, 1)
            ]
        )
    )


def compute_expected_runs(rows: list[tuple]) -> Counter:
    partitions = defaultdict(list)
    max_event_time = max(row[3] for row in rows)
    expected = Counter()
    for feed, partition, offset, event_time in rows:
        partitions[feed, partition].append((offset, event_time))
    for key, events in partitions.items():
        previous_last = None
        for first, last in find_contiguous_runs({offset for offset, _ in events}):
            duplicate_count = sum(first <= offset <= last for offset, _ in events) - (
                last - first + 1
            )
            gap_since = min(
                event_time for offset, event_time in events if offset >= first
            )
            is_overdue = max_event_time - gap_since > timedelta(days=1)
            gap = (
                (0, None, False)
                if previous_last is None
                else (first - previous_last - 1, gap_since.timestamp(), is_overdue)
            )
            expected[(*key, first, last, duplicate_count, *gap)] += 1
            previous_last = last
    return expected


def read_stored_runs(spark, folder: str) -> Counter:
    return to_multiset(
        read_runs(spark, folder).withColumn(
            "gap_since", F.col("gap_since").cast("double")
        )
    )


def get_state_bytes(spark, folder: str) -> int:
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    return state_df.agg(F.sum(F.length("value.groupState.runs"))).first()[0]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 6)), min_size=1))
def test_merged_runs_match_union_of_offsets(spans):
    merged = merge_runs(
        np.array([(first, first + delta, 1, -first) for first, delta in spans])
    )
    all_offsets = {first + step for first, delta in spans for step in range(delta + 1)}
    for (first, last), run in zip(
        find_contiguous_runs(all_offsets), merged, strict=True
    ):
        starts_in_run = [start for start, _ in spans if first <= start <= last]
        assert run.tolist() == [first, last, len(starts_in_run), -max(starts_in_run)]


def test_stored_runs_match_reference_after_each_epoch_with_out_of_order_input(
    spark, folder
):
    rng = random.Random(1)
    boundaries = [-SEGMENT_SIZE, 0, SEGMENT_SIZE, 2 * SEGMENT_SIZE, 2**40]
    positions = {
        (rng.choice([-1, 0, 1, 32]), 1, rng.choice(boundaries) + rng.randint(-4, 3))
        for _ in range(200)
    }
    rows = [
        (*position, at(rng.randint(0, 3 * MINUTES_PER_DAY)))
        for position in sorted(positions)
    ]
    batches = [
        rng.choices([row for row in rows if row[3] <= at(days * MINUTES_PER_DAY)], k=80)
        for days in (1, 1.5, 3)
    ]
    replay = create_replay(*[create_records_df(spark, batch) for batch in batches])
    processed_rows = []
    for batch in batches:
        run_replay([replay], [start_gap_monitor(replay.stream, folder)], 1)
        processed_rows += batch
        assert read_stored_runs(spark, folder) == compute_expected_runs(processed_rows)


def test_timeout_flags_idle_partition_with_microsecond_precision_and_late_record_clears_flag(
    spark, folder
):
    just_after_deadline = at(MINUTES_PER_DAY) + timedelta(microseconds=1)
    batches = [
        [(1, 1, 1, at(0)), (1, 1, 3, at(0)), (2, 1, 1, at(1))],
        [(500, 1, 1, at(MINUTES_PER_DAY))],
        [(500, 1, 2, just_after_deadline)],
        [(1, 1, 2, at(-9 * MINUTES_PER_DAY))],
    ]
    replay = create_replay(*[create_records_df(spark, batch) for batch in batches])
    snapshots = []
    query = start_gap_monitor(replay.stream, folder)
    try:
        while replay.deliver():
            query.processAllAvailable()
            idle_runs_df = read_runs(spark, folder).filter("feed_id = 1")
            snapshots.append(
                sorted(
                    idle_runs_df.select(
                        "first_offset", "last_offset", "is_overdue"
                    ).collect()
                )
            )
    finally:
        query.stop()
    assert snapshots == [
        *[[(1, 1, False), (3, 3, is_overdue)] for is_overdue in (False, False, True)],
        [(1, 3, False)],
    ]
    last_epoch_df = read_epoch(
        spark, f"{folder}/runs", query.id, query.lastProgress.batchId
    )
    assert to_multiset(last_epoch_df.select("feed_id", "first_offset")) == {(1, 1): 1}


def test_state_size_scales_with_gap_count_not_record_count(spark, tmp_path):
    initial_range = range(1, 1000)
    medium_range = range(1000, 10_000)
    large_range = range(10_000, 2 * SEGMENT_SIZE + 5)
    is_missing = F.col("row_offset") % 100 == 50
    batches = [
        dense(spark, initial_range).filter(~is_missing),
        dense(spark, medium_range),
        dense(spark, initial_range),
        dense(spark, large_range),
    ]
    replay = create_replay(*batches)
    folder = str(tmp_path)
    state_sizes = []
    for _ in batches:
        run_replay([replay], [start_gap_monitor(replay.stream, folder)], 1)
        state_sizes.append(get_state_bytes(spark, folder) // 32)
    assert state_sizes == [11, 11, 1, 3]
    assert read_stored_runs(spark, folder) == {
        (1, 1, 1, large_range[-1], 989, 0, None, False): 1
    }


def test_deduplication_recovers_from_crash_preserves_values_and_removes_working_tables(
    spark, tmp_path
):
    edge_case_columns = {
        "big": F.when(F.col("row_offset") % 2 == 0, F.lit(2**63 - 1)),
        "far": F.timestamp_micros(F.lit(253402300799999999)),
        "nested": F.struct(
            F.array(F.lit(float("nan")), F.lit(None)).alias("ratios"),
            F.lit(b"\xff").alias("raw"),
        ),
        "text": F.lit('"\\\n\x00😀'),
    }
    offset_ranges = [range(640), range(630, 650), range(-2, 5), range(-2, 651)]
    replay = create_replay(
        *[
            dense(spark, offsets)
            .union(dense(spark, offsets))
            .withColumns(edge_case_columns)
            for offsets in offset_ranges
        ]
    )
    folder = str(tmp_path)
    scratch_dir = Folder(get_shared_path(spark, ""))
    initial_entries = scratch_dir.names("")
    with planned_failure():
        faulty_sink = register_faulty_sink(spark, Fault(epoch_id=1, after_commit=True))
        run_replay(
            [replay], [start_deduplication(replay.stream, folder, sink=faulty_sink)]
        )
    run_replay([replay], [start_deduplication(replay.stream, folder)])
    actual_df = read_committed(spark, f"{folder}/table")
    expected_df = dense(spark, range(-2, 651)).withColumns(edge_case_columns)
    assert actual_df.count() == 653 and expected_df.exceptAll(actual_df).isEmpty()
    assert (
        scratch_dir.names("") == initial_entries
        and get_state_bytes(spark, folder) == 2 * 16
    )


def test_deduplication_splits_large_partition_into_bounded_groups(spark, tmp_path):
    replay = create_replay(
        dense(spark, range(70_000)), dense(spark, range(65_000, 70_001))
    )
    folder = str(tmp_path)
    run_replay([replay], [start_deduplication(replay.stream, folder)])
    state_df = (
        spark.read.format("statestore")
        .load(f"{folder}/checkpoint")
        .select("value.groupState.runs")
    )
    runs = [np.frombuffer(row.runs, np.int64) for row in state_df.collect()]
    assert sorted(last - first + 1 for first, last in runs) == [4465, 65_536]
    assert column(read_committed(spark, f"{folder}/table"), "row_offset") == list(
        range(70_001)
    )


def test_small_feeds_share_state_groups_and_keep_separate_runs(spark, tmp_path):
    rows = [
        (feed, 1, offset, at(4 * feed + offset % 7))
        for feed in range(-256, 512)
        for offset in (0, 2, SEGMENT_SIZE - 1)
    ]
    replay = create_replay(create_records_df(spark, rows))
    folder = str(tmp_path)
    run_replay([replay], [start_gap_monitor(replay.stream, folder)])
    assert spark.read.format("statestore").load(f"{folder}/checkpoint").count() == 3
    assert read_stored_runs(spark, folder) == compute_expected_runs(rows)


def test_contiguous_marks_share_state_groups_and_need_no_watermark_across_restart(
    spark, tmp_path
):
    folder = str(tmp_path)
    batches = [
        [(feed, 1, offset, at(0)) for feed in range(512) for offset in batch]
        for batch in ((1, 3, 5), (2, 3))
    ]
    replay = create_replay(*[create_records_df(spark, batch) for batch in batches])
    feeds_df = table(spark, "feeds", [])
    for expected_marks in ((5, 1, 2), (5, 3, 1)):
        query = start_contiguous_marks(replay.stream, feeds_df, folder)
        run_replay([replay], [query], 1)
        assert to_multiset(read_contiguous_marks(spark, folder)) == {
            (feed, 1, *expected_marks): 1 for feed in range(512)
        }
        assert not query.lastProgress.eventTime
    assert spark.read.format("statestore").load(f"{folder}/checkpoint").count() == 2
