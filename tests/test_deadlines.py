"""Tests for stuck-epoch alerts, regardless of the arrival order of epoch starts and commit decisions."""

from __future__ import annotations

import random
from pathlib import Path

from tablefeed import read_committed, read_receipts
from tablefeed.session import get_shared_path
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.storage import Folder
from tablefeed.streaming.control import drain
from tablefeed.streaming.deadlines import read_stuck_epochs, start_stuck_epoch_monitor
from tablefeed.tables import load_stream
from tests.support import at, to_multiset, table


def append_to_logs(
    spark, folder: str, starts: list[tuple], decisions: list[tuple]
) -> None:
    """Append starts (epoch, minutes) to checkpoint_log and decisions (epoch, decision, minutes) to commit_log."""
    logs = {
        "checkpoint_log": [
            ("job", epoch, at(minutes), None, True) for epoch, minutes in starts
        ],
        "commit_log": [
            (0, "job", epoch, decision, at(minutes), 1, None)
            for epoch, decision, minutes in decisions
        ],
    }
    for name, rows in logs.items():
        table(spark, name, rows).repartition(1).write.parquet(
            f"{folder}/{name}.parquet", "append"
        )


def watch(spark, folder: str, **options) -> dict[int, int]:
    """Restart the monitor, process all available input, and return the abort count for each stuck epoch."""
    streams = [
        load_stream(spark, folder, name) for name in ("checkpoint_log", "commit_log")
    ]
    drain(start_stuck_epoch_monitor(*streams, folder, **options))
    alerts = (
        read_stuck_epochs(spark, folder).select("epoch_id", "abort_count").collect()
    )
    assert len(alerts) == len(dict(alerts))
    return dict(alerts)


def compute_expected_overdue_epochs(
    starts: list[tuple], decisions: list[tuple]
) -> dict[int, int]:
    on_time_decisions = {
        epoch: [
            decision
            for epoch_id, decision, minutes in decisions
            if epoch_id == epoch and 0 <= minutes - start <= 0.5
        ]
        for epoch, start in starts
    }
    return {
        epoch: len(outcomes)
        for epoch, outcomes in on_time_decisions.items()
        if "committed" not in outcomes
    }


def test_alerts_match_reference_with_out_of_order_input_and_crashes_before_and_after_commit(
    spark, folder
):
    rng = random.Random(3)
    starts = [(epoch, epoch) for epoch in rng.choices(range(60), k=90)]
    decisions = [
        (
            epoch,
            rng.choice(["committed", "aborted", "aborted"]),
            epoch + rng.choice([-0.25, 0, 0.25, 0.5, 0.75]),
        )
        for epoch in rng.choices(range(65), k=180)
    ]
    for batch, fault in enumerate(
        [
            None,
            Fault(epoch_id=1, before_commit=True),
            Fault(epoch_id=2, after_commit=True),
        ]
    ):
        append_to_logs(
            spark,
            folder,
            starts[30 * batch : 30 * (batch + 1)],
            decisions[60 * batch : 60 * (batch + 1)],
        )
        if fault:
            with planned_failure():
                watch(spark, folder, sink=register_faulty_sink(spark, fault))
        assert watch(spark, folder) == compute_expected_overdue_epochs(
            starts[: 30 * (batch + 1)], decisions[: 60 * (batch + 1)]
        )


def test_decisions_are_aggregated_and_only_changed_findings_are_written(spark, folder):
    aborts = [(0, "aborted", i / 4000) for i in range(2000)]
    append_to_logs(spark, folder, [(0, 0), (1, 0)], [*aborts, (1, "committed", 0)])
    assert watch(spark, folder) == {0: 2000}
    append_to_logs(
        spark,
        folder,
        [(1, 0)],
        [(0, "aborted", 0.5), (1, "aborted", 0), (2, "aborted", 0)],
    )
    assert watch(spark, folder) == {0: 2001}

    rows_per_epoch_df = (
        read_receipts(spark, f"{folder}/findings").groupBy("epoch_id").sum("row_count")
    )
    assert dict(rows_per_epoch_df.collect()) == {0: 2, 1: 1}
    assert to_multiset(read_committed(spark, f"{folder}/early").select("epoch_id")) == {
        (2,): 1
    }
    assert not Path(folder, "checkpoint", "state").exists()
    assert not [
        name
        for name in Folder(get_shared_path(spark, "")).names("")
        if name.startswith("temporary-table")
    ]
