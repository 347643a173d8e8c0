"""Tests for reconciling per-epoch progress reports with the sink's commit receipts."""

from __future__ import annotations

import json
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablefeed import write_audited, write_stream_audited
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.storage import Folder
from tablefeed.streaming.progress import ProgressRecorder, audit_epochs
from tablefeed.streaming.replay import run_replay_by_trigger
from tests.support import create_replay, to_multiset, records


def test_audit_detects_missing_and_duplicate_rows_and_counts_replayed_epoch_once(
    spark, folder
):
    replay = create_replay(
        *[records(spark, offsets) for offsets in ([1, 2], [3, 4, 4], [10, 11], [20])]
    )
    reports_path = f"{folder}/reports"
    table_path = f"{folder}/table"
    write_audited(records(spark, [0]), table_path)
    copies = F.explode(
        F.array_repeat(
            F.lit(0), F.expr("CASE row_offset WHEN 10 THEN 0 WHEN 20 THEN 2 ELSE 1 END")
        )
    )

    def run_stream(**options):
        with ProgressRecorder(spark, reports_path) as recorder:
            faulty_df = (
                recorder.observe(replay.stream, high=F.max("row_offset"))
                .withColumn("copy", copies)
                .drop("copy")
            )
            run_replay_by_trigger(
                replay,
                partial(
                    write_stream_audited,
                    faulty_df,
                    table_path,
                    f"{folder}/checkpoint",
                    **options,
                ),
            )

    with planned_failure():
        run_stream(
            sink=register_faulty_sink(spark, Fault(epoch_id=1, after_commit=True))
        )
    after_crash_df = audit_epochs(spark, reports_path, table_path).select(
        "epoch_id", "verdict"
    )
    assert to_multiset(after_crash_df) == {(0, "match"): 1, (1, "unreported"): 1}
    run_stream()
    audit_rows = (
        audit_epochs(spark, reports_path, table_path).orderBy("epoch_id").collect()
    )
    assert [
        (row.input_rows, row.figures["high"], row.committed_rows, row.verdict)
        for row in audit_rows
    ] == [
        (2, 2, 2, "match"),
        (3, 4, 3, "match"),
        (2, 11, 1, "short"),
        (1, 20, 2, "excess"),
    ]
    end_offsets = [row.source_end for row in audit_rows]
    assert [row.source_start for row in audit_rows] == [
        json.dumps([None]),
        *end_offsets[:-1],
    ] and len(set(end_offsets)) == 4
    assert len({row.job_id for row in audit_rows}) == 1


def test_recorder_raises_when_report_write_fails(spark, folder):
    replay = create_replay(records(spark, [1]))
    with mock.patch.object(Folder, "claim_json", side_effect=PermissionError):
        with pytest.raises(RuntimeError, match="Not every report"), ProgressRecorder(
            spark, folder
        ) as recorder:
            writer = (
                recorder.observe(replay.stream)
                .writeStream.format("noop")
                .option("checkpointLocation", folder)
            )
            run_replay_by_trigger(
                replay, lambda **trigger: writer.trigger(**trigger).start()
            )
