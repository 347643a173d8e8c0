"""Test receipt checksums and key filters against full-scan comparisons and lookups."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablefeed import (
    Summaries,
    assign_writers,
    compact,
    compare_folders,
    find_keys,
    read_committed,
    read_receipts,
    verify_folder,
    write_audited,
    write_stream_audited,
)
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.streaming.replay import run_replay
from tablefeed.tables import RECORD_ID_COLUMNS
from tests.odd_tables import BOUNDARY_VALUES
from tests.support import create_replay, at, to_multiset, data_dir, records, table

CHECKSUM_SUMMARIES = Summaries(checksums=RECORD_ID_COLUMNS)
KEY_FILTER_SUMMARIES = Summaries(key_filter=["key"])


def list_data_files(df) -> list[str]:
    return [file for file in df.inputFiles() if "/data/" in file]


def test_compare_locates_all_mismatch_types_regardless_of_partitioning_and_order(
    spark, folder
):
    rng = random.Random(1)
    record_ids = {
        (
            rng.choice([1, 2, None]),
            1,
            rng.choice(BOUNDARY_VALUES) + rng.randint(-70, 70),
        )
        for _ in range(600)
    }
    rows = [
        (*record_id, at(0), None, "k", "v") for record_id in sorted(record_ids, key=str)
    ]
    mutations = {
        "missing": lambda row: ([row, row], []),
        "extra": lambda row: ([], [row]),
        "repeated": lambda row: ([row], [row] * 3),
        "thinned": lambda row: ([row] * 3, [row]),
        "altered by a microsecond": lambda row: (
            [row],
            [(*row[:3], at(0) + timedelta(microseconds=1), *row[4:])],
        ),
        "altered by a moved value": lambda row: (
            [(*row[:5], None, "v")],
            [(*row[:5], "v", None)],
        ),
        "altered by an empty key": lambda row: (
            [(*row[:5], None, "v")],
            [(*row[:5], "", "v")],
        ),
    }
    rng.shuffle(rows)
    original = rows[len(mutations) :]
    replica = rows[len(mutations) :][::-1]
    expected = Counter()
    for (name, mutate), row in zip(mutations.items(), rows):
        original_rows, replica_rows = mutate(row)
        original = original + original_rows
        replica = replica + replica_rows
        start = row[2] // 64 * 64 - 1
        expected[
            (
                *row[:3],
                name.split()[0],
                len(original_rows),
                len(replica_rows),
                start,
                start + 64,
            )
        ] += 1

    write_audited(
        table(spark, "feed_records", original).coalesce(2),
        f"{folder}/a",
        summaries=CHECKSUM_SUMMARIES,
    )
    for batch in (replica[::2], replica[1::2]):
        batch_df = table(spark, "feed_records", batch).coalesce(3)
        write_audited(
            batch_df.select(*batch_df.columns[::-1]),
            f"{folder}/b",
            "append",
            summaries=CHECKSUM_SUMMARIES,
        )
    assert to_multiset(compare_folders(spark, f"{folder}/a", f"{folder}/b")) == expected


def test_compare_reads_only_mismatched_files_without_shuffling_payload(
    spark, configure, folder, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_df = spark.range(0, 200_000, 1, 8).select(
        F.lit(1).alias("part"), "id", F.lit("same").alias("payload")
    )
    altered_df = source_df.withColumn(
        "payload", F.when(F.col("id") == 123_456, "other").otherwise(F.col("payload"))
    )
    for name, df in (("a", source_df), ("b", altered_df)):
        write_audited(
            df, f"{folder}/{name}", summaries=Summaries(checksums=["part", "id"])
        )
    paths_before = sorted(Path(folder).rglob("*"))

    diff_df = compare_folders(spark, f"{folder}/a", f"{folder}/b")
    diff_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )
    assert to_multiset(diff_df) == {(1, 123_456, "altered", 1, 1, 123_455, 123_519): 1}
    assert len(list_data_files(diff_df)) == 2
    assert list_data_files(compare_folders(spark, f"{folder}/a", f"{folder}/a")) == []
    assert sorted(Path(folder).rglob("*")) == paths_before
    checksums_a, checksums_b = (
        to_multiset(
            read_receipts(spark, f"{folder}/{name}").select("partition_id", "checksum")
        )
        for name in "ab"
    )
    assert [partition_id for partition_id, _ in checksums_a - checksums_b] == [4]


def test_stream_with_aborted_epoch_matches_compacted_upserts(spark, folder):
    replay = create_replay(records(spark, range(50)), records(spark, range(50, 99)))
    paths = (f"{folder}/a", f"{folder}/c")
    with planned_failure():
        faulty_sink = register_faulty_sink(spark, Fault(epoch_id=1, before_commit=True))
        run_replay(
            [replay],
            [
                write_stream_audited(
                    replay.stream,
                    *paths,
                    summaries=CHECKSUM_SUMMARIES,
                    sink=faulty_sink,
                )
            ],
        )
    run_replay(
        [replay],
        [write_stream_audited(replay.stream, *paths, summaries=CHECKSUM_SUMMARIES)],
    )

    for offsets in (range(70), range(30, 99)):
        write_audited(
            records(spark, offsets),
            f"{folder}/b",
            "update",
            keys=RECORD_ID_COLUMNS,
            summaries=CHECKSUM_SUMMARIES,
        )
    with pytest.raises(ValueError, match="compact it first"):
        compare_folders(spark, paths[0], f"{folder}/b")
    compact(spark, f"{folder}/b")
    assert compare_folders(spark, paths[0], f"{folder}/b").isEmpty()
    write_audited(records(spark, [99]), f"{folder}/b", "append")
    with pytest.raises(ValueError, match="Not every commit"):
        compare_folders(spark, paths[0], f"{folder}/b")


def test_verify_supports_all_data_types_and_detects_modified_file(spark, folder):
    typed_df = spark.read.parquet(f"{data_dir('sf0.001')}/typed_rows.parquet")
    write_audited(
        typed_df, folder, summaries=Summaries(checksums=["is_active", "row_id"])
    )
    assert verify_folder(spark, folder).isEmpty()

    [file] = Path(folder, "data").rglob("*.parquet")
    arrow_table = pq.read_table(file)
    remarks = pa.array(
        ["edited behind the sink's back", *arrow_table["remark"].to_pylist()[1:]]
    )
    pq.write_table(
        arrow_table.set_column(
            arrow_table.column_names.index("remark"), "remark", remarks
        ),
        file,
    )
    [mismatch] = verify_folder(spark, folder).collect()
    assert (
        mismatch.range_start < arrow_table["row_id"][0].as_py() <= mismatch.range_end
        and mismatch.surplus_rows == 0
    )


def test_key_filters_have_no_false_negatives_and_few_false_positives(spark, folder):
    for job_index, row_count in enumerate((20, 32_000, 130_000)):
        df = spark.range(job_index * 10**6, job_index * 10**6 + row_count).toDF("key")
        write_audited(
            assign_writers(df, 4, "key"),
            folder,
            "append",
            job_id=str(job_index),
            summaries=KEY_FILTER_SUMMARIES,
        )

    existing_keys = [7, 10**6 + 2, 2 * 10**6 + 1, 2 * 10**6 + 5]
    result = find_keys(
        spark,
        folder,
        spark.createDataFrame([(key,) for key in existing_keys * 2], "key INT"),
    )
    assert sorted(result.rows.collect()) == [
        (key, str(key // 10**6), 0, key % 4, 0) for key in existing_keys
    ]
    assert len(list_data_files(result.rows)) == 3

    all_keys_result = find_keys(spark, folder, read_committed(spark, folder))
    assert all_keys_result.candidates.select("key").distinct().count() == 162_020
    assert (all_keys_result.candidates.count() - 162_020) / (162_020 * 11) < 0.004


def test_find_keys_handles_upserts_files_without_filters_and_compaction(spark, folder):
    def write_rows(job_id, mode, rows, **options):
        df = spark.createDataFrame(rows, "key STRING, value INT").coalesce(1)
        write_audited(df, folder, mode, job_id=job_id, **options)

    keys_df = spark.createDataFrame([("a",), (None,), ("absent",)], "key STRING")
    write_rows("unfiltered", "append", [("a", 1), ("A", 2)])
    with pytest.raises(ValueError, match="no key filters"):
        find_keys(spark, folder, keys_df)
    write_rows(
        "filtered",
        "append",
        [("a", 3), (None, 4), ("a ", 5)],
        summaries=KEY_FILTER_SUMMARIES,
    )
    write_rows(
        "by-value", "update", [("b", 3)], keys=["value"], summaries=KEY_FILTER_SUMMARIES
    )
    for _ in range(2):
        matched_df = find_keys(spark, folder, keys_df).rows
        assert to_multiset(matched_df.select("key", "value", "job_id")) == {
            ("a", 1, "unfiltered"): 1,
            (None, 4, "filtered"): 1,
        }
        compact(spark, folder)
    assert (
        list_data_files(find_keys(spark, folder, keys_df.filter("key = 'absent'")).rows)
        == []
    )


def test_compare_reports_only_real_mismatches_when_checksum_trees_are_chunked_differently(
    spark, folder
):
    source_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "1 AS part", "id % 50000 * 64 + id DIV 50000 AS offset"
    )
    replica_df = source_df.filter("offset != 6401").sortWithinPartitions(
        F.desc("offset")
    )
    for name, df in (("a", source_df), ("b", replica_df)):
        write_audited(
            df, f"{folder}/{name}", summaries=Summaries(checksums=["part", "offset"])
        )
    assert to_multiset(compare_folders(spark, f"{folder}/a", f"{folder}/b")) == {
        (1, 6401, "missing", 1, 0, 6399, 6463): 1
    }
