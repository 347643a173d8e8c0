"""The operators' rules, each on a few rows whose result was worked out by hand."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablefeed import read_committed
from tablefeed.operators import checkpoints, delivery, jobs
from tablefeed.plans import stages
from tests.support import at, to_multiset, table

MINUTE_US = 60_000_000


def local(minutes: float) -> datetime:
    """An instant as Spark hands it to Python."""
    return at(minutes).astimezone().replace(tzinfo=None)


def record(offset, value="v", key=None, feed=1, partition=1):
    return feed, partition, offset, at(offset), None, key, value


def job(
    job_id, mode=None, kind="batch", path="/t", minute=0, columns=None, trigger_ms=None
):
    return job_id, kind, 1, None, path, mode, trigger_ms, at(minute), None, columns


def decision(commit_id, job_id, epoch=0, attempts=(0,), verdict="committed", minute=0):
    return (
        commit_id,
        job_id,
        epoch,
        verdict,
        at(minute),
        1,
        [(0, attempt, 1) for attempt in attempts],
    )


def make_staged_row(job_id, offset, value="v", key=None, epoch=0, attempt=0):
    return job_id, epoch, 0, attempt, 1, offset, key, value


@pytest.fixture
def run(spark):
    """Run a job on the given rows; the tables not given are empty."""

    def apply(function, **rows) -> Counter:
        def load(_, __, name):
            return table(spark, name, rows.get(name, [])).coalesce(1)

        with mock.patch.multiple(
            jobs,
            load=load,
            load_all=lambda _, __, *names: [load(_, __, name) for name in names],
        ):
            with mock.patch.object(
                jobs.IndexedLog,
                "of_table",
                lambda *where: jobs.load(*where, "feed_records"),
            ):
                return to_multiset(function(spark, ""))

    return apply


def test_reader_lag(run):
    marks = [
        (7, 1, 1, 9, at(0)),
        (7, 1, 1, 1, at(1)),
        (7, 1, 1, 2, at(1)),
        (8, 1, 1, 70, at(0)),
        (8, 1, 1, 70, at(0)),
    ]
    log = [record(2), record(5), record(5), record(69)]
    log += [record(3, partition=2), record(4, partition=2), record(1, feed=2)]
    assert run(
        jobs.reader_lag,
        saved_marks=marks,
        feeds=[(1, None, 2, 3, None)],
        feed_records=log,
    ) == {
        (7, 1, 1, 2, 69, 67, 2, local(5)): 1,
        (7, 1, 2, 3, 4, 1, 1, local(4)): 1,
        (8, 1, 1, 70, 69, -1, 0, None): 1,
        (8, 1, 2, 3, 4, 1, 1, local(4)): 1,
    }


DELIVERY_TABLES = {
    "write_jobs": [job("a"), job("whole", "COMPLETE")],
    "commit_log": [
        decision(1, "a", attempts=(0, 0)),
        decision(2, "a", attempts=(1,)),
        decision(3, "whole"),
    ],
    "staged_rows": [
        *[
            make_staged_row("a", 2),
            make_staged_row("a", 4),
            make_staged_row("a", 4),
            make_staged_row("a", 5, "V"),
            make_staged_row("a", 6, key="k"),
            make_staged_row("a", 8),
        ],
        *[make_staged_row("a", 3, attempt=1), make_staged_row("whole", 1)],
    ],
    "feed_records": [record(offset) for offset in (1, 2, 3, 3, 4, 5, 6, 7, 9)],
}


def test_delivery_audit(run):
    assert run(jobs.delivery_audit, **DELIVERY_TABLES) == {("a", 6, 1, 2, 1, 1): 1}


def test_delivery_repair(spark, folder):
    tables = [table(spark, name, rows) for name, rows in DELIVERY_TABLES.items()]
    delivery.repair_delivery(*tables, folder, f"{folder}-quarantine")
    kinds = [
        (1, "kept"),
        (0, "restored"),
        (2, "deduplicated"),
        (1, "corrected"),
        (1, "corrected"),
        (0, "restored"),
    ]
    assert to_multiset(read_committed(spark, folder)) == {
        ("a", 1, n, None, "v", *kind): 1 for n, kind in enumerate(kinds, 2)
    }
    assert to_multiset(read_committed(spark, f"{folder}-quarantine")) == {
        (*make_staged_row("a", 8), 1): 1
    }


def test_a_repair_reads_each_staged_payload_once_and_quarantines_every_copy(
    spark, folder
):
    strays = [make_staged_row("a", 8), make_staged_row("a", 8, "other", key="k")]
    given = {**DELIVERY_TABLES, "staged_rows": DELIVERY_TABLES["staged_rows"] + strays}
    tables = {name: table(spark, name, rows) for name, rows in given.items()}
    reads = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda value: reads.add(1) or value, "string")
    tables["staged_rows"] = tables["staged_rows"].withColumn(
        "string_value", counted("string_value")
    )
    delivery.repair_delivery(*tables.values(), folder, f"{folder}-quarantine")
    assert reads.value == len(given["staged_rows"])
    assert to_multiset(read_committed(spark, f"{folder}-quarantine")) == {
        (*strays[0], 1): 2,
        (*strays[1], 1): 1,
    }


def test_target_current_rows(run):
    writers = [job("old"), job("new", "Overwrite"), job("skip", "ignore"), job("late")]
    writers += [job("up", "update"), job("more", kind="microbatch")]
    rows = [
        make_staged_row(name, 1, key="k") for name in ("old", "skip", "late", "more")
    ]
    rows += [
        make_staged_row("new", 1, key="k"),
        make_staged_row("new", 2, key="K"),
        make_staged_row("new", 3),
    ]
    rows += [make_staged_row("up", 4, key="k"), make_staged_row("up", 5)]
    log = [decision(number, writer[0]) for number, writer in enumerate(writers)]
    assert run(
        jobs.target_current_rows, write_jobs=writers, commit_log=log, staged_rows=rows
    ) == Counter(
        ("/t", commit_id, 1, offset, key, "v")
        for commit_id, offset, key in [
            (1, 2, "K"),
            (1, 3, None),
            (4, 4, "k"),
            (4, 5, None),
            (5, 1, "k"),
        ]
    )


def test_target_schema_drift(run):
    writers = [
        job(
            "a",
            columns=[
                ("ID", "INT"),
                ("id", "string"),
                ("gone", "int"),
                ("blank", None),
                ("typed", None),
            ],
        ),
        job("ab"),
        job(
            "b",
            columns=[
                ("typed", "int"),
                None,
                (None, "int"),
                ("blank", None),
                ("id", "int"),
                (" new", "DATE"),
            ],
        ),
        job("c", path="/other", columns=[]),
    ]
    assert run(jobs.target_schema_drift, write_jobs=writers) == {
        ("b", "gone", "/t", "a", "dropped", "int", None): 1,
        ("b", "typed", "/t", "a", "retyped", None, "int"): 1,
        ("b", " new", "/t", "a", "added", None, "date"): 1,
    }


def test_overlapping_writers(run):
    spans = {
        "b": (0, 10),
        "a": (0, 4),
        "touching": (10, 20),
        "inside": (12, 13),
        "instant": (2, 2),
        "far": (0, 20),
    }
    writers = [
        job(name, path="/T" if name == "far" else "/t", minute=start)
        for name, (start, _) in spans.items()
    ]
    log = [
        decision(0, name, verdict="aborted", minute=end)
        for name, (_, end) in spans.items()
    ]
    assert run(
        jobs.overlapping_writers, write_jobs=[*writers, job("idle")], commit_log=log
    ) == {
        ("a", "b", "/t", local(0), local(4)): 1,
        ("touching", "inside", "/t", local(12), local(13)): 1,
    }


def test_abort_streaks(run):
    history = [
        (1, 0, "aborted", 5),
        (3, 1, "COMMITTED", 6),
        (4, 1, "committed", 4),
        (9, 2, "aborted", 7),
    ]
    log = [
        decision(number, "a", epoch, verdict=verdict, minute=minute)
        for number, epoch, verdict, minute in history
    ]
    assert run(jobs.abort_streaks, commit_log=[*log, decision(2, "b")]) == {
        (1, "a", 0, 2, local(5), local(4), -MINUTE_US): 1,
        (9, "a", 2, 1, local(7), None, None): 1,
    }


def test_epoch_throughput(run):
    receipts = [(0, 0, 30), (0, 1, 90), (1, 0, 30), (2, 0, None), (None, 0, 7), None]
    log = [(1, "a", 0, "committed", at(1), 3, receipts)]
    log += [
        decision(2, "a", minute=9),
        decision(3, "a", 1),
        decision(4, "b", attempts=()),
    ]
    entries = [
        ("a", 0, at(0), None, True),
        ("a", 0, at(0), None, True),
        ("b", 0, at(0), "{", False),
    ]
    writers = [job("a", trigger_ms=60_000)]
    assert run(
        jobs.epoch_throughput,
        commit_log=log,
        checkpoint_log=entries,
        write_jobs=writers,
    ) == {
        ("a", 0, 120, 90, MINUTE_US, 2.0, False): 1,
        ("b", 0, 0, 0, 0, None, None): 1,
    }


def test_replayed_epoch_check(run):
    log = [decision(number, "a", attempts=(number,)) for number in range(3)] + [
        decision(3, "a", verdict="aborted")
    ]
    log += [decision(number, "empty", attempts=()) for number in (4, 5)]
    rows = [
        make_staged_row("a", 1),
        make_staged_row("a", 2),
        *[make_staged_row("a", offset, attempt=1) for offset in (1, 1, 2)],
    ]
    rows += [
        make_staged_row("a", 1, attempt=2),
        make_staged_row("a", 2, key="", attempt=2),
        make_staged_row("a", 3, attempt=2),
    ]
    assert run(jobs.replayed_epoch_check, commit_log=log, staged_rows=rows) == {
        (1, 0, "a", 0, 0, 0, True): 1,
        (2, 0, "a", 0, 1, 2, False): 1,
        (5, 4, "empty", 0, 0, 0, True): 1,
    }


def test_label_decode(run):
    # Made up for the test; the last three lines are damaged on purpose.
    tails = [
        "5 of 5",
        '3 in range of ({"rowNum":3} through {"rowNum":6}]',
        "-1 in range of -2 and 0",
    ]
    tails += ["1 OF 5", "1234567890 of 5"]
    texts = [
        f"JobId: j-1 | Partition: 0, AttemptNumber: 0 | *** [Partition: 2 || Row {tail}] ***"
        for tail in tails
    ]
    lines = [(1, number, text) for number, text in enumerate([*texts, f"{texts[0]} "])]
    assert run(jobs.label_decode, console_lines=lines * 2) == {
        (1, 0, "j-1", "batch", 2, 5, 0, 5, True): 1,
        (1, 1, "j-1", "microbatch", 2, 3, 3, 6, False): 1,
        (1, 2, "j-1", "continuous", 2, -1, -2, 0, True): 1,
    }


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            jobs.checkpoint_decode,
            [("a", 0, None, "scalar", 2, True), ("a", 1, None, "scalar", 1, True)],
        ),
        (jobs.checkpoint_resume_points, [("a", 1, 1, 1, None)]),
        (jobs.checkpoint_rewinds, [("a", 1, None, 1, 0, 2, 1)]),
        (jobs.read_since_checkpoint, [("a", 1, 2, 1, None, "v")]),
        (jobs.epoch_replay, [("a", 0, 1, offset, 0, 2, "v") for offset in (1, 2)]),
    ],
)
def test_other_fields_never_hide_a_checkpointed_offset(run, function, expected):
    texts = [
        '{"end of text":"x","sealed":{},"rowNum":2}',
        '{"rowNum":1,"deep":' + "[" * 5000 + "]" * 5000 + "}",
    ]
    assert run(
        function,
        checkpoint_log=[
            ("a", epoch, at(0), text, True) for epoch, text in enumerate(texts)
        ],
        write_jobs=[job("a", kind="microbatch")],
        feeds=[(1, None, 1, 0, None)],
        feed_records=[record(1), record(2)],
    ) == Counter(expected)


def test_a_checkpoint_audit_shows_rewinds_and_the_range_to_replay(spark):
    texts = [
        '{"rowNum":5}',
        '{"partitionOffsets":[{"partition":2,"offset":3}]}',
        '{"rowNum":4}',
    ]
    log = table(
        spark,
        "checkpoint_log",
        [("a", epoch, at(0), text, epoch < 2) for epoch, text in enumerate(texts)],
    )
    assert sorted(
        to_multiset(checkpoints.audit_checkpoint(log, 2).drop("job_id")),
        key=lambda row: row[:2],
    ) == [
        (0, 1, 5, True, False, 1, 0, 4),
        (0, 2, 5, True, False, 1, 3, 4),
        (1, 1, None, True, False, 1, 0, 4),
        (1, 2, 3, True, True, 1, 3, 4),
        (2, 1, 4, False, True, 1, 0, 4),
        (2, 2, 4, False, False, 1, 3, 4),
    ]


@pytest.mark.parametrize(
    "function",
    [
        jobs.offset_range_read,
        jobs.read_since_marks,
        jobs.read_since_checkpoint,
        jobs.epoch_replay,
    ],
)
def test_incremental_reads_push_their_bounds_into_their_one_scan(
    spark, configure, folder, capsys, function
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rows = {
        "feed_records": [
            record(offset, feed=feed) for feed in range(3) for offset in range(60)
        ],
        "feeds": [(1, None, 1, 50, None)],
        "replay_requests": [(1, 1, 50, 59)],
        "saved_marks": [(7, 1, 1, 50, at(0))],
        "write_jobs": [job("a", kind="microbatch")],
        "checkpoint_log": [("a", 0, at(0), '{"rowNum":59}', False)],
    }
    for name in rows:
        table(spark, name, rows[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    write = stages.write_working_table
    with mock.patch.object(
        stages,
        "write_working_table",
        lambda rows, path: (rows.explain(), write(rows, path)),
    ):
        result = function(spark, folder)
    result.explain()
    assert sorted(row.row_offset for row in result.collect()) == list(range(51, 60))
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "feed_records.parquet" in line
    ]
    [pushed] = [scan.partition("PushedFilters")[2] for scan in scans]
    assert (
        "GreaterThanOrEqual(feed_id,1)" in pushed
        and "LessThanOrEqual(feed_id,1)" in pushed
    )
    assert re.search(
        r"GreaterThan\(row_offset,50\)|GreaterThanOrEqual\(row_offset,51\)", pushed
    )
