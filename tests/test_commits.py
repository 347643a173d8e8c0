"""Tests for committed table state after mixed write modes, compactions and concurrent writes."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import WriterCommitMessage

from tablefeed import (
    ConcurrentWriteError,
    SchemaConflictError,
    compact,
    read_committed,
    read_decisions,
    read_epoch,
    read_epochs,
    read_receipts,
    register,
    registry,
    unreferenced_files,
    write_audited,
    write_text_lines,
)
from tablefeed.sinks import writing
from tablefeed.sinks.drills import write_concurrently
from tablefeed.sinks.formats import FolderWriter
from tablefeed.sinks.reading import read_groups
from tablefeed.sinks.storage import resolve_path
from tests.support import to_multiset, column


def write(spark, folder, mode, rows, keys=("key",), **options):
    df = spark.createDataFrame(rows, "key STRING, value INT").coalesce(1)
    return write_audited(
        df, folder, mode, keys=keys if mode == "update" else (), **options
    )


def test_upsert_preserves_rows_with_unmatched_keys(spark, folder):
    initial_rows = [("a", 1), ("a", 2), (None, 3), (None, 4)]
    write(spark, folder, "append", initial_rows)
    write(spark, folder, "update", [("z", 9)])
    assert to_multiset(read_committed(spark, folder)) == Counter(
        [*initial_rows, ("z", 9)]
    )
    write(spark, folder, "update", [(None, 5)])
    write(spark, folder, "append", [("z", 10)])
    assert to_multiset(read_committed(spark, folder)) == Counter(
        [("a", 1), ("a", 2), (None, 5), ("z", 9), ("z", 10)]
    )


@pytest.mark.parametrize("seed", range(2))
def test_mixed_write_modes_give_same_rows_with_and_without_compaction(
    spark, folder, seed
):
    rng, expected = random.Random(seed), []
    modes = [
        "update",
        "append",
        "update",
        "overwrite",
        *rng.choices(["append", "update"], k=3),
    ]
    for step, mode in enumerate(modes):
        rows, key_index = [
            (rng.choice(["a", "b", None]), rng.randint(1, 3)) for _ in range(2)
        ], rng.randrange(2)
        upserted_keys = {row[key_index] for row in rows} if mode == "update" else set()
        expected = [
            row
            for row in expected
            if mode != "overwrite" and row[key_index] not in upserted_keys
        ] + rows
        for path in (folder, f"{folder}-compacted"):
            write(spark, path, mode, rows, keys=[("key", "value")[key_index]])
        if step % 2 == seed:
            compact(spark, f"{folder}-compacted")
        assert to_multiset(read_committed(spark, f"{folder}-compacted")) == Counter(
            expected
        )
    assert to_multiset(read_committed(spark, folder)) == Counter(expected)


def test_upsert_preserves_null_key_rows_when_match_nulls_is_false(spark, folder):
    write(spark, folder, "append", [("a", 1), (None, 2)])
    write(spark, folder, "update", [("a", 3), (None, 4)], match_nulls=False)
    assert to_multiset(read_committed(spark, folder)) == Counter(
        [("a", 3), (None, 2), (None, 4)]
    )
    assert column(
        read_groups(spark, folder, spark.sql("SELECT NULL::STRING AS key")), "value"
    ) == [2, 4]


def test_second_concurrent_upsert_stages_rows_but_is_aborted(spark, folder):
    jobs = {"first": spark.range(0, 2, 1, 1), "second": spark.range(1, 4, 1, 1)}
    assert write_concurrently(spark, jobs, folder, "update", keys=["id"]) == {"second"}
    assert column(read_committed(spark, folder), "id") == [0, 1]
    receipts_df = read_receipts(spark, folder).select("job_id", "decision", "row_count")
    assert to_multiset(receipts_df) == {
        ("first", "committed", 2): 1,
        ("second", "aborted", 3): 1,
    }


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("append", [("a", 1), ("a", 3), ("b", 2)]),
        ("update", [("a", 3), ("b", 2)]),
        ("overwrite", [("a", 3)]),
    ],
)
def test_compaction_preserves_concurrent_commit(spark, folder, mode, expected):
    write(spark, folder, "append", [("a", 1), ("b", 2)])

    def write_after_concurrent_commit(*args, **kwargs):
        write(spark, folder, mode, [("a", 3)])
        return write_audited(*args, **kwargs)

    with mock.patch.object(writing, "write_audited", write_after_concurrent_commit):
        compact(spark, folder)
    committed_df = read_committed(spark, folder)
    assert sorted(to_multiset(committed_df).elements()) == expected
    assert not set(column(unreferenced_files(spark, folder), "reason")) - {"replaced"}
    compact(spark, folder)
    assert to_multiset(read_committed(spark, folder)) == to_multiset(committed_df)


def test_epoch_commits_are_idempotent_in_any_order(spark, folder):
    committed = [
        write(spark, folder, "append", [("a", epoch)], job_id="j", epoch_id=epoch)
        for epoch in (5, 3, 5, 3)
    ]
    assert committed == ["j", "j", None, None]
    assert column(read_committed(spark, folder), "value") == [3, 5]
    assert column(read_epoch(spark, folder, "j", 3), "value") == [3]
    assert column(read_epochs(spark, folder, "j", 4), "value") == [5]


def test_rejects_type_or_format_change_before_any_task_runs(spark, folder):
    write(spark, folder, "append", [("a", 1)])
    write_audited(spark.sql("SELECT 'b' AS key"), folder, "append")
    compact(spark, folder)
    incompatible_df = spark.sql("SELECT raise_error('a task ran')::STRING AS VALUE")
    with pytest.raises(SchemaConflictError, match="value .* is int, not string"):
        write_audited(incompatible_df, folder, "append")
    with pytest.raises(PySparkException, match="SchemaConflictError"):
        incompatible_df.write.format("audit").mode("append").save(folder)
    with pytest.raises(PySparkException, match="holds parquet files"):
        write_text_lines(incompatible_df, folder, "append")
    assert to_multiset(read_committed(spark, folder)) == {("a", 1): 1, ("b", None): 1}
    assert column(read_decisions(spark, folder), "decision") == ["committed"] * 3
    write_audited(spark.sql("SELECT 'text' AS value"), folder, "overwrite")
    assert column(read_committed(spark, folder), "value") == ["text"]


def test_concurrent_write_conflicts_with_upsert_but_not_append(spark, folder):
    def commit(writer: FolderWriter, job_id: str) -> None:
        message = WriterCommitMessage()
        message.order, message.receipt = writer.order, {}
        writer.commit_epoch(job_id, 0, [message])

    schema = spark.range(1).schema
    upsert_writer = FolderWriter({"path": folder, "keys": '["id"]'}, schema, "update")
    first_writer, second_writer = (
        FolderWriter({"path": folder}, schema, "append") for _ in range(2)
    )
    commit(first_writer, "first")
    commit(second_writer, "second")
    with pytest.raises(ConcurrentWriteError):
        commit(upsert_writer, "late")


@pytest.mark.parametrize(
    "path, resolved",
    [
        ("/x", "hdfs://name:8020/x"),
        ("x/y", "hdfs://name:8020/user/me/x/y"),
        ("file:/x", "file:/x"),
        ("s3a://b/x", "s3a://b/x"),
    ],
)
def test_path_without_scheme_resolves_to_default_file_system(path, resolved):
    assert resolve_path(path, "hdfs://name:8020/user/me") == resolved


def test_dataframe_writer_uses_session_path_resolution(spark, tmp_path):
    session = spark.newSession()
    session._jvm.SparkSession.setActiveSession(session._jsparkSession)
    try:
        with mock.patch.object(registry, "qualify", return_value=f"file:{tmp_path}"):
            register(session)
        session.range(2).write.format("audit").mode("append").save("relative")
    finally:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    assert column(read_committed(spark, f"{tmp_path}/relative"), "id") == [0, 1]


def test_read_groups_pushes_down_key_filters(spark, folder, capsys):
    write(spark, folder, "update", [(key, 1) for key in "abcd"])
    write(spark, folder, "update", [("a", 2), ("b", 2)])
    groups_df = read_groups(
        spark, folder, spark.createDataFrame([("a",), ("c",)], "key STRING")
    )
    assert to_multiset(groups_df) == {("a", 2): 1, ("c", 1): 1}
    groups_df.explain("formatted")
    filter_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert filter_lines and all(
        "GreaterThanOrEqual(key,a)" in line and "In(key, [a,c])" in line
        for line in filter_lines
    )


def test_read_shuffles_only_pre_upsert_rows_without_duplicating_key_column(
    spark, configure, folder
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    for mode, keys in (
        ("append", range(10)),
        ("update", range(5, 105)),
        ("append", range(100, 300)),
    ):
        batch_df = spark.range(keys.start, keys.stop, 1, 1).selectExpr(
            "id AS key", f"'{keys.start}' AS payload"
        )
        write_audited(batch_df, folder, mode, keys=["key"] if mode == "update" else ())
    committed_df = read_committed(spark, folder)
    assert Counter(row.payload for row in committed_df.collect()) == {
        "0": 5,
        "5": 100,
        "100": 200,
    }

    plan_nodes = [committed_df._jdf.queryExecution().executedPlan()]
    shuffles = []
    for node in plan_nodes:
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and "payload" in (
            column_names := list(node.schema().fieldNames())
        ):
            shuffles.append(
                (column_names, node.metrics().apply("shuffleRecordsWritten").value())
            )
    assert shuffles == [(["key", "payload", "_audit_order"], 10)]
