from __future__ import annotations

import json
import shutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed import (
    FolderExistsError,
    assign_writers,
    batch_rows,
    compact,
    microbatch_rows,
    read_committed,
    read_decisions,
    read_receipts,
    read_task_aborts,
    register,
    unreferenced_files,
    write_audited,
    write_stream_audited,
    write_text_lines,
)
from tablefeed.operators.commits import check_commit_completeness
from tablefeed.operators.console import parse_decisions, format_decisions
from tablefeed.registry import FORMATS
from tablefeed.sinks import jobs
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.formats import FolderWriter
from tablefeed.streaming.control import drain
from tests.support import to_multiset, column, data_dir


def numbers(spark, first, last):
    return spark.range(first, last + 1, numPartitions=2)


def test_default_source_writes_25_rows_and_5_receipts(spark, folder):
    job_id = write_audited(batch_rows(spark), folder)
    committed_df = read_committed(spark, folder, provenance=True)
    assert to_multiset(committed_df.drop("string_value")) == {
        (job_id, 0, partition_id, 0): 5 for partition_id in range(5)
    }
    receipts_df = read_receipts(spark, folder).select(
        "job_id", "write_mode", "decision", "partition_id", "row_count"
    )
    assert sorted(to_multiset(receipts_df)) == [
        (job_id, "errorifexists", "committed", partition_id, 5)
        for partition_id in range(5)
    ]
    (decision,) = read_decisions(spark, folder).collect()
    assert StructType.fromJson(json.loads(decision.schema_json)).names == [
        "string_value"
    ]


def test_dataframe_writer_api_appends_and_overwrites(spark, folder):
    register(spark)
    for first, mode, expected_ids in [
        (1, "append", [1, 2]),
        (3, "append", [1, 2, 3, 4]),
        (5, "overwrite", [5, 6]),
    ]:
        numbers(spark, first, first + 1).write.format("audit").mode(mode).save(folder)
        assert column(read_committed(spark, folder), "id") == expected_ids


def test_empty_commit_creates_table(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_committed(spark, folder)
    write_audited(spark.range(0), folder)
    assert write_audited(numbers(spark, 1, 2), folder, "Ignore") is None
    with pytest.raises(FolderExistsError):
        write_audited(numbers(spark, 1, 2), folder)
    assert read_committed(spark, folder).count() == 0
    assert read_decisions(spark, folder).count() == 1


def test_all_data_types_round_trip(spark, folder):
    extra_columns = {
        "wait": F.make_dt_interval(secs=F.col("quantity")),
        "local time": F.col("seen_at").cast("timestamp_ntz"),
        "strict.inner": F.when(
            F.col("is_active"), F.struct(F.lit(1).alias("never_null"))
        ),
    }
    input_df = spark.read.parquet(
        f"{data_dir('sf0.01')}/typed_rows.parquet"
    ).withColumns(extra_columns)
    write_audited(input_df, folder)
    committed_df = read_committed(spark, folder)
    assert committed_df.schema.simpleString() == input_df.schema.simpleString()
    assert repr(committed_df.orderBy("row_id").collect()) == repr(
        input_df.orderBy("row_id").collect()
    )


def test_failed_overwrite_preserves_data_and_records_abort(spark, folder):
    write_audited(numbers(spark, 1, 2), folder)
    with planned_failure():
        write_audited(
            numbers(spark, 3, 9),
            folder,
            "overwrite",
            sink=register_faulty_sink(spark, Fault(partition_id=1)),
        )
    assert column(read_committed(spark, folder), "id") == [1, 2]
    abort = read_decisions(spark, folder).filter("decision = 'aborted'").first()
    assert (abort.write_mode, abort.task_count, abort.receipts[1]) == (
        "overwrite",
        2,
        None,
    )
    assert (
        read_task_aborts(spark, folder).filter("partition_id = 1").first().row_count
        == 4
    )


def test_retried_write_increments_attempt_number_and_excludes_failed_attempt(
    spark, folder
):
    input_df = assign_writers(numbers(spark, -5, 10), 4, "id")
    job_id = write_audited(
        input_df,
        folder,
        tries=2,
        sink=register_faulty_sink(spark, Fault(partition_id=3, attempts=1)),
    )
    committed_df = read_committed(spark, folder, provenance=True).drop("epoch_id")
    assert sorted(to_multiset(committed_df).elements()) == [
        (row_id, job_id, row_id % 4, 1) for row_id in range(-5, 11)
    ]
    orphan_files = unreferenced_files(spark, folder).collect()
    assert any(
        file.reason == "superseded" and "/3-0-" in file.path for file in orphan_files
    )
    assert not {file.path for file in orphan_files} & set(committed_df.inputFiles())


def test_task_retry_job_records_abort(spark):
    writers_df = jobs.batch_sink_task_retry(spark, data_dir("sf0.001"))
    assert writers_df.filter("partition_id = 3").first().aborted_attempts >= 1


def test_rerun_with_same_job_id_is_idempotent(spark, folder):
    assert write_audited(numbers(spark, 1, 2), folder, job_id="nightly") == "nightly"
    assert write_audited(numbers(spark, 1, 2), folder, job_id="nightly") is None
    numbers(spark, 1, 2).write.format("audit").mode("append").option(
        "jobId", "nightly"
    ).save(folder)
    assert column(read_committed(spark, folder), "id") == [1, 2]


def test_read_committed_provides_snapshot_isolation(spark, folder):
    write_audited(numbers(spark, 1, 2), folder)
    snapshot_df = read_committed(spark, folder)
    write_audited(numbers(spark, 3, 4), folder, "overwrite")
    assert column(snapshot_df, "id") == [1, 2]
    assert column(unreferenced_files(spark, folder), "reason") == [
        "replaced",
        "replaced",
    ]


def test_read_prunes_columns_and_pushes_down_filters(spark, folder, capsys):
    write_audited(numbers(spark, 1, 9).withColumn("unused", F.lit("x")), folder)
    read_committed(spark, folder).filter("id > 7").select("id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(id,7)" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_append_supports_adding_columns(spark, folder):
    write_audited(numbers(spark, 1, 1), folder)
    write_audited(
        numbers(spark, 2, 2).withColumn("note", F.lit("new")), folder, "append"
    )
    assert to_multiset(read_committed(spark, folder)) == {(1, None): 1, (2, "new"): 1}


def test_write_allows_provenance_column_names(spark, folder):
    write_audited(numbers(spark, 1, 1).toDF("job_id"), folder)
    assert column(read_committed(spark, folder), "job_id") == [1]
    with pytest.raises(ValueError, match="clash"):
        read_committed(spark, folder, provenance=True)


@pytest.mark.parametrize(
    "columns, mode, options",
    [
        (["_audit_job_id"], "append", {}),
        (["a"], "upsert", {}),
        (["a"], "update", {}),
        (["a"], "update", {"keys": ["b"]}),
        (["a"], "append", {"job_id": "../elsewhere"}),
    ],
)
def test_invalid_writes_are_rejected_before_any_task_runs(
    spark, folder, columns, mode, options
):
    with pytest.raises(PySparkException, match="ValueError"):
        write_audited(numbers(spark, 1, 1).toDF(*columns), folder, mode, **options)
    assert read_decisions(spark, folder).count() == 0


def test_write_text_lines_escapes_line_breaks(spark, folder):
    input_df = spark.createDataFrame(
        [(1, "a\\b\r\né"), (None, "")], "number INT, text STRING"
    ).coalesce(1)
    job_id = write_text_lines(input_df, folder)
    prefix = f"JobId: {job_id} | Partition: 0, AttemptNumber: 0 | *** "
    assert column(read_committed(spark, folder), "line_text") == [
        prefix + r"[1,a\\b\r\né] ***",
        prefix + "[null,] ***",
    ]
    assert (
        StructType.fromJson(
            json.loads(read_decisions(spark, folder).first().schema_json)
        )
        == input_df.schema
    )
    with pytest.raises(ValueError, match="text lines"):
        compact(spark, folder)


def test_epoch_replayed_after_crash_is_committed_once(spark, folder):
    stream = microbatch_rows(
        spark, partitions=2, rowsperpartition=1, maxEpochs=3, withOffsets=True
    )
    paths = folder, f"{folder}-checkpoint"
    with planned_failure():
        drain(
            write_stream_audited(
                stream,
                *paths,
                sink=register_faulty_sink(spark, Fault(epoch_id=1, after_commit=True)),
            )
        )
    query = write_stream_audited(stream, *paths)
    drain(query)
    assert column(read_committed(spark, folder), "row_offset") == [1, 1, 2, 2, 3, 3]
    decisions_df = read_decisions(spark, folder)
    actual = to_multiset(decisions_df.select("job_id", "epoch_id", "decision"))
    assert actual == {(query.id, epoch, "committed"): 1 for epoch in range(3)}
    assert column(check_commit_completeness(decisions_df), "is_complete") == [True] * 3


def test_epoch_without_receipts_records_abort_with_query_id(spark, folder):
    stream = microbatch_rows(spark, partitions=1, maxEpochs=1)
    query = write_stream_audited(
        stream,
        folder,
        f"{folder}-checkpoint",
        sink=register_faulty_sink(spark, Fault()),
    )
    with planned_failure():
        drain(query)
    decisions_df = read_decisions(spark, folder)
    assert to_multiset(decisions_df.select("job_id", "decision")) == {
        (query.id, "aborted"): 1
    }
    parsed_df = parse_decisions(
        format_decisions(decisions_df.withColumn("is_stream", F.lit(True)))
    )
    assert to_multiset(
        parsed_df.select("job_id", "epoch_id", "null_receipts", "decision")
    ) == {(query.id, 0, 1, "aborted"): 1}


def test_continuous_trigger_is_rejected(spark, folder):
    stream = spark.readStream.format("rate").load()
    with pytest.raises(ValueError, match="continuous"):
        write_stream_audited(
            stream, folder, f"{folder}-checkpoint", continuous="1 second"
        )
    with pytest.raises(RuntimeError, match="no receipt"):
        FolderWriter({"path": folder}, spark.range(1).schema, "append").commit_epoch(
            "query", 0, [None]
        )


def test_table_is_readable_after_copy_to_new_path(spark, folder):
    write_audited(numbers(spark, 1, 2), folder)
    assert column(
        read_committed(spark, shutil.copytree(folder, f"{folder}-copy")), "id"
    ) == [1, 2]


def test_formats_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tablefeed' not in sys.modules"
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(FORMATS),
        cwd=tmp_path,
        check=True,
    )
