"""Test streaming queries with out-of-order input and restarts between epochs."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablefeed import read_committed, read_epoch, read_receipts, write_stream_audited
from tablefeed.sinks import writing
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.writing import for_each_epoch
from tablefeed.streaming import aggregates, deadlines, monitors, routing, stalls
from tablefeed.streaming.control import drain
from tablefeed.streaming.replay import (
    Replay,
    slice_by_range,
    run_replay,
    run_replay_by_trigger,
    replay_table,
)
from tablefeed.tables import load_stream
from tests.support import create_replay, at, to_multiset, column, records, table


def test_load_stream_reads_table_in_place_in_bounded_epochs(spark, folder):
    records(spark, range(120)).repartition(24).write.parquet(
        f"{folder}/feed_records.parquet"
    )
    file_sizes = [file.stat().st_size for file in Path(folder).rglob("part-*")]
    stream = load_stream(spark, folder, "feed_records", epoch_bytes=2 * max(file_sizes))
    epochs = []
    with_file_name_df = stream.select("row_offset", F.input_file_name())
    drain(
        for_each_epoch(
            with_file_name_df,
            f"{folder}/checkpoint",
            lambda batch_df, *_: epochs.append(batch_df.collect()),
        )
    )
    assert len(epochs) == 12
    assert sorted(offset for epoch in epochs for offset, _ in epoch) == list(range(120))
    assert all(
        "/feed_records.parquet/" in file for epoch in epochs for _, file in epoch
    )


@pytest.mark.parametrize(
    "files, epoch_bytes, count", [(1, 2**30, 3), (4, 2**30, 3), (4, 1, 12)]
)
def test_replay_produces_multiple_bounded_epochs_for_any_file_layout(
    spark, configure, folder, files, epoch_bytes, count
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    records(spark, range(120)).repartition(files).write.parquet(
        f"{folder}/feed_records.parquet"
    )
    replay = replay_table(
        spark, folder, "feed_records", "row_offset", epoch_bytes=epoch_bytes
    )
    epochs = []
    query = for_each_epoch(
        replay.stream,
        f"{folder}/checkpoint",
        lambda batch_df, *_: epochs.append(batch_df.collect()),
    )
    run_replay([replay], [query])
    assert len(epochs) == count
    assert sorted(offset for epoch in epochs for (offset,) in epoch) == list(range(120))


def test_replay_by_trigger_processes_one_slice_per_epoch_in_order(spark, folder):
    input_df = spark.range(-3, 6, 1, 9)
    ids_by_epoch = {}
    replay = Replay(input_df, slice_by_range(input_df, F.col("id")))

    def collect_ids(batch_df, job_id, epoch_id):
        ids_by_epoch[epoch_id] = column(batch_df, "id")

    run_replay_by_trigger(
        replay, partial(for_each_epoch, replay.stream, folder, collect_ids)
    )
    assert ids_by_epoch == {0: [-3, -2, -1], 1: [0, 1, 2], 2: [3, 4, 5]}


def test_deduplicates_across_restart_and_keeps_late_records(spark, folder):
    replay = create_replay(records(spark, [5, 5, 9]), records(spark, [9, 1, 5]))
    for _ in range(2):
        run_replay([replay], [routing.start_deduplication(replay.stream, folder)], 1)
    committed_df = read_committed(spark, f"{folder}/table", provenance=True).select(
        "row_offset", "epoch_id"
    )
    assert to_multiset(committed_df) == {(5, 0): 1, (9, 0): 1, (1, 1): 1}


def test_upsert_recovers_from_post_commit_crash_and_writes_only_changes(spark, folder):
    def create_keyed_records_df(*pairs):
        return table(
            spark,
            "feed_records",
            [(1, 1, offset, at(offset), None, key, "") for key, offset in pairs],
        )

    replay = create_replay(
        create_keyed_records_df(("a", 5), ("b", 1)),
        create_keyed_records_df(("b", 7)),
        create_keyed_records_df(("a", 2), ("b", 6)),
    )

    def start_upsert(sink):
        changes_df = aggregates.get_latest_per_key(replay.stream)
        return write_stream_audited(
            changes_df,
            folder,
            f"{folder}-checkpoint",
            "update",
            keys=aggregates.KEY_COLUMNS,
            sink=sink,
        )

    with planned_failure():
        run_replay(
            [replay],
            [
                start_upsert(
                    register_faulty_sink(spark, Fault(epoch_id=1, after_commit=True))
                )
            ],
        )
    query = start_upsert("audit")
    run_replay([replay], [query])
    assert to_multiset(
        read_committed(spark, folder).select("record_key", "row_offset")
    ) == {("a", 5): 1, ("b", 7): 1}
    row_counts_df = (
        read_receipts(spark, folder).groupBy("epoch_id", "write_mode").sum("row_count")
    )
    assert sorted(to_multiset(row_counts_df)) == [
        (0, "update", 2),
        (1, "update", 1),
        (2, "update", 2),
    ]


def test_late_record_closes_offset_gap(spark, folder):
    feeds_df = table(spark, "feeds", [(1, None, 1, 60, None)])
    replay = create_replay(
        records(spark, [3, *range(61, 64), *range(65, 128), 200]),
        records(spark, [64, 64]),
    )
    snapshots = []
    for _ in range(2):
        run_replay(
            [replay],
            [monitors.start_contiguous_marks(replay.stream, feeds_df, folder)],
            1,
        )
        snapshots += to_multiset(
            monitors.read_contiguous_marks(spark, folder).drop(
                "feed_id", "source_partition"
            )
        )
    assert snapshots == [(200, 63, 64), (200, 127, 1)]


def test_late_records_split_and_remove_stalls_across_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(writing, "COMPACT_AFTER", 1)
    replay = create_replay(
        records(spark, [0, 200, 300]),
        records(spark, [100, 240]),
        records(spark, [40, 160]),
    )
    snapshots = []
    for _ in range(3):
        run_replay([replay], [stalls.start_stall_monitor(replay.stream, folder)], 1)
        snapshots.append(
            sorted(
                to_multiset(
                    stalls.read_stalls(spark, folder).select(
                        "last_offset", "next_offset"
                    )
                )
            )
        )
    assert snapshots == [[(0, 200), (200, 300)], [(0, 100), (100, 200)], []]


def test_only_commit_within_deadline_clears_stuck_epoch_alert(spark, folder):
    def create_commit_log_df(*rows):
        log_rows = [
            (0, "job", epoch, decision, at(minutes), 1, None)
            for epoch, decision, minutes in rows
        ]
        return table(spark, "commit_log", log_rows)

    checkpoint_replay = create_replay(
        table(
            spark,
            "checkpoint_log",
            [("job", epoch, at(0), None, True) for epoch in (0, 1)],
        )
    )
    commit_replay = create_replay(
        create_commit_log_df((1, "aborted", 0)),
        create_commit_log_df((0, "committed", 0.5), (1, "committed", 0.51)),
    )
    snapshots = []
    for _ in range(2):
        run_replay(
            [checkpoint_replay, commit_replay],
            [
                deadlines.start_stuck_epoch_monitor(
                    checkpoint_replay.stream, commit_replay.stream, folder
                )
            ],
            1,
        )
        snapshots.append(
            sorted(
                to_multiset(
                    deadlines.read_stuck_epochs(spark, folder).select(
                        "epoch_id", "abort_count"
                    )
                )
            )
        )
    assert snapshots == [[(0, 0), (1, 1)], [(1, 1)]]


def test_commit_tail_emits_each_epoch_once_across_restart(spark, folder):
    staged_df = table(
        spark,
        "staged_rows",
        [("job", 0, 0, attempt, 1, attempt, None, "é") for attempt in (0, 1)],
    )
    commits = [
        (attempt, "job", 0, "committed", at(0), 1, [(0, attempt, 1)])
        for attempt in (0, 1)
    ]
    replay = create_replay(
        *[table(spark, "commit_log", [commit]) for commit in commits]
    )
    for _ in range(2):
        run_replay(
            [replay], [routing.start_commit_tail(replay.stream, staged_df, folder)], 1
        )
    assert to_multiset(routing.read_releases(spark, folder)) == {("job", 0, 0, 1, 2): 1}
    assert to_multiset(
        read_committed(spark, f"{folder}/rows").select("attempt_number", "commit_id")
    ) == {(0, 0): 1}


def test_handover_requires_committed_backfill(spark, folder):
    replay = create_replay(records(spark, [1]))
    with pytest.raises(ValueError, match="no committed backfill"):
        routing.start_handover(
            replay.stream, folder, f"{folder}-marks", f"{folder}-checkpoint"
        )


def test_handover_deduplicates_late_records_and_skips_backfilled_offsets(spark, folder):
    paths = f"{folder}/table", f"{folder}/marks"
    routing.backfill(records(spark, [1, 2, 3]), F.col("row_offset") <= 2, *paths)
    replay = create_replay(records(spark, [2, 3, 5]), records(spark, [1, 3, 4]))
    for _ in range(2):
        query = routing.start_handover(replay.stream, *paths, f"{folder}/checkpoint")
        run_replay([replay], [query], 1)
    assert column(read_committed(spark, paths[0]), "row_offset") == [1, 2, 3, 4, 5]
    assert column(read_epoch(spark, paths[0], query.id, 1), "row_offset") == [4]
