from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tablefeed import (
    batch_rows,
    low_latency_rows,
    microbatch_rows,
    paced_rows,
    read_committed,
    register,
    write_stream_audited,
)
from tablefeed.operators.checkpoints import decode_entries, read_checkpoint
from tablefeed.sources import formats, jobs
from tablefeed.sources.formats import BATCH_ROWS, MicroBatchReader, PacedReader
from tablefeed.streaming.control import drain
from tests.support import at, to_multiset, column, table

LAST_OFFSET = 2**40


@pytest.mark.parametrize(
    "options, partitions, rows",
    [
        ({}, 5, 5),
        ({"partitions": 1}, 1, 5),
        ({"PARTITIONS": "+01", "rowsPerPartition": 1, "colour": "blue"}, 1, 1),
    ],
)
def test_batch_source_labels_every_partition_and_row(spark, options, partitions, rows):
    source_df = batch_rows(spark, **options)
    labels = [
        f"Partition: {p} || Row {n} of {rows}"
        for p in range(1, partitions + 1)
        for n in range(1, rows + 1)
    ]
    assert source_df.schema == StructType().add("string_value", "string", False)
    assert column(source_df, "string_value") == labels
    assert source_df.rdd.getNumPartitions() == partitions


def test_batch_source_spans_multiple_arrow_batches(spark):
    source_df = batch_rows(
        spark, partitions=1, rowsperpartition=BATCH_ROWS + 2, withOffsets=True
    )
    assert column(source_df, "row_offset") == list(range(1, BATCH_ROWS + 3))


@pytest.mark.parametrize(
    "open_source, name, value",
    [
        (batch_rows, "partitions", "0"),
        (batch_rows, "rowsperpartition", "-1"),
        (batch_rows, "partitions", "many"),
        (batch_rows, "partitions", " 3"),
        (microbatch_rows, "rowsperpartition", "2147483648"),
        (microbatch_rows, "withOffsets", "yes"),
        (paced_rows, "end", "0"),
        (paced_rows, "start", "1.5"),
        (low_latency_rows, "partitions", "0"),
    ],
)
def test_invalid_option_error_includes_name_and_value(spark, open_source, name, value):
    with pytest.raises(
        (PySparkException, ValueError), match=f"Option {name} .*{value}"
    ):
        open_source(spark, **{name: value})


def test_invalid_option_is_rejected_in_sql(spark):
    register(spark)
    with pytest.raises(
        PySparkException, match="Option partitions must be at least 1, not 0"
    ):
        spark.sql("CREATE TEMPORARY VIEW refused USING rowgen OPTIONS (Partitions '0')")


def test_mismatched_schema_is_rejected(spark):
    register(spark)
    with pytest.raises(
        PySparkException, match="rowgen gives struct<string_value:string>"
    ):
        spark.read.format("rowgen").schema("number INT").load().collect()


@pytest.mark.parametrize("options, count", [({}, 25), ({"partitions": 1}, 5)])
def test_trigger_once_emits_one_microbatch(spark, options, count):
    writer = (
        microbatch_rows(spark, **options)
        .writeStream.format("memory")
        .queryName("one_trigger")
    )
    assert writer.trigger(once=True).start().awaitTermination(120)
    labels = column(spark.table("one_trigger"), "string_value")
    assert len(set(labels)) == len(labels) == count
    assert (
        labels[0]
        == 'Partition: 1 || Row 1 in range of ({"rowNum":0} through {"rowNum":5}]'
    )


def test_restart_resumes_from_checkpointed_offset(spark, folder):
    for max_epochs in (2, 2, 3):
        stream = microbatch_rows(
            spark,
            partitions=1,
            rowsperpartition=10,
            maxEpochs=max_epochs,
            withOffsets=True,
        )
        drain(write_stream_audited(stream, folder, f"{folder}-checkpoint"))
    assert column(read_committed(spark, folder), "row_offset") == list(range(1, 31))
    entries_df = decode_entries(read_checkpoint(spark, f"{folder}-checkpoint"))
    offsets_df = entries_df.select(
        "epoch_id", "offset_form", "end_offset", "is_committed"
    )
    assert sorted(to_multiset(offsets_df)) == [
        (0, "scalar", 10, True),
        (1, "scalar", 20, True),
        (2, "scalar", 30, True),
    ]


def test_repeated_latest_offset_calls_do_not_advance_offset():
    reader = MicroBatchReader(1, ["string_value"], step=5, epochs=None)
    assert reader.latestOffset() == reader.latestOffset() == {"rowNum": 5}
    with pytest.raises(ValueError, match="cannot go back"):
        reader.partitions({"rowNum": 5}, {"rowNum": 0})


def test_paced_reader_resumes_by_partition_id_and_stops_at_end_offset(monkeypatch):
    reader = PacedReader(3, ["string_value"], start=-2, end=9)
    saved_offset = {
        "partitionOffsets": [
            {"partition": 2, "offset": 8},
            {"partition": 1, "offset": 4},
        ]
    }
    reader.partitions(saved_offset, saved_offset)
    for now in (100.0, 101.2):
        monkeypatch.setattr(formats.time, "monotonic", lambda now=now: now)
        latest_offset = reader.latestOffset()
    assert reader.offsets(latest_offset) == {1: 6, 2: 9, 3: 0}
    (batch,) = reader.read(reader.partitions(saved_offset, latest_offset)[1])
    assert batch["string_value"].to_pylist() == [
        "Partition: 2 || Row 9 in range of -2 and 9"
    ]


@pytest.fixture(scope="module")
def two_feeds(spark, tmp_path_factory):
    """Write two feeds; the larger has two partitions and a last offset that exceeds 32 bits."""
    tables_dir = tmp_path_factory.mktemp("feeds")
    positions = [(1, 1, 9), (2, 4, 5), (2, 7, LAST_OFFSET)]
    records_df = table(
        spark,
        "feed_records",
        [(*position, at(0), None, None, "") for position in positions],
    )
    records_df.write.parquet(f"{tables_dir}/feed_records.parquet")
    return str(tables_dir)


def test_timed_run_returns_contiguous_prefix_of_each_partition(spark, two_feeds):
    rows = jobs.continuous_feed_extension(spark, two_feeds, seconds=2).collect()
    for partition in (1, 2):
        offsets = sorted(
            row.row_offset - LAST_OFFSET
            for row in rows
            if row.source_partition == partition
        )
        assert offsets == list(range(1, len(rows) // 2 + 1)) and len(offsets) >= 4
    for partition, offset, label, _ in rows:
        assert (
            label
            == f"Partition: {partition} || Row {offset} in range of {LAST_OFFSET} and {LAST_OFFSET + 10**6}"
        )


def test_cumulative_receipt_row_counts_match_partition_offsets_per_epoch(
    spark, two_feeds
):
    receipts = (
        jobs.continuous_epoch_commits(spark, two_feeds).orderBy("epoch_id").collect()
    )
    expected_offsets = {1: LAST_OFFSET, 2: LAST_OFFSET}
    for receipt in receipts:
        entries = json.loads(receipt.offset_json)["partitionOffsets"]
        partition_offsets = {entry["partition"]: entry["offset"] for entry in entries}
        expected_offsets[receipt.partition_id + 1] += receipt.row_count
        assert (
            partition_offsets[receipt.partition_id + 1]
            == expected_offsets[receipt.partition_id + 1]
        )
    assert expected_offsets[1] == expected_offsets[2] >= LAST_OFFSET + 6
    assert {(receipt.job_id, receipt.decision) for receipt in receipts} == {
        (receipts[0].job_id, "committed")
    }


def test_paced_source_advances_on_each_trigger_once_run(spark, folder):
    stream = paced_rows(spark, partitions=1, end=100, withOffsets=True)
    row_counts = [0]
    for _ in range(2):
        write_stream_audited(
            stream, folder, f"{folder}-checkpoint", once=True
        ).awaitTermination()
        offsets = column(read_committed(spark, folder), "row_offset")
        assert (
            offsets == list(range(1, len(offsets) + 1))
            and len(offsets) > row_counts[-1]
        )
        row_counts.append(len(offsets))
