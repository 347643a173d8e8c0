"""Tests for offset-based streaming of a stored log across failures, restarts and appends."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tablefeed import read_committed, read_decisions
from tablefeed.operators.file_index import IndexedLog
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sources.stored_log import StoredLogReader
from tablefeed.streaming.control import drain
from tablefeed.streaming.cursor import OffsetCursor
from tablefeed.streaming.replay import run_replay
from tablefeed.tables import RECORD_ID_COLUMNS
from tests.support import at, to_multiset, write_log_file, table


@pytest.fixture
def log(spark, tmp_path):
    return IndexedLog(spark, f"{tmp_path}/the log", f"{tmp_path}/index")


def test_partition_offset_ranges_stay_contiguous_after_failure_and_append(
    spark, log, tmp_path
):
    positions = [(1, 1, offset) for offset in (3, 4, 12, 13, 25)] + [
        (2, 1, offset) for offset in (-2, 19, 19, 20)
    ]
    random.Random(1).shuffle(positions)
    write_log_file(tmp_path / "the log" / "a.parquet", positions)
    write_log_file(tmp_path / "the log" / "b.parquet", positions[:4])
    log.refresh()
    paths = f"{tmp_path}/table", f"{tmp_path}/checkpoint"

    cursor = OffsetCursor(log, f"{tmp_path}/cursor", limit=10)
    cursor.deliver()
    with planned_failure():
        run_replay(
            [cursor],
            [cursor.start_copy(*paths, register_faulty_sink(spark, Fault(epoch_id=1)))],
        )
    assert to_multiset(read_committed(spark, paths[0]).select("row_offset")) == {
        (3,): 1,
        (4,): 1,
        (12,): 1,
        (-2,): 1,
    }
    assert sorted(cursor.vector(1).collect()) == [(1, 1, 12, 22), (2, 1, 7, 17)]

    # The new partition sorts first, so matching offsets to partitions by list index would misalign them.
    write_log_file(tmp_path / "the log" / "c.parquet", [(0, 9, 500), (1, 1, 33)])
    log.refresh()
    restored_cursor = OffsetCursor(log, f"{tmp_path}/cursor", limit=10)
    run_replay([restored_cursor], [restored_cursor.start_copy(*paths)])
    output_df = read_committed(spark, paths[0], provenance=True).select(
        "epoch_id", *RECORD_ID_COLUMNS, "range_start", "range_end"
    )
    assert sorted(output_df.collect()) == [
        *[(0, 1, 1, offset, 2, 12) for offset in (3, 4, 12)],
        (0, 2, 1, -2, -3, 7),
        (1, 1, 1, 13, 12, 22),
        (2, 0, 9, 500, 499, 500),
        (2, 1, 1, 25, 22, 32),
        *[(2, 2, 1, offset, 17, 20) for offset in (19, 20)],
        (3, 1, 1, 33, 32, 33),
    ]
    assert not restored_cursor.deliver() and restored_cursor.steps == 4
    assert to_multiset(
        read_decisions(spark, paths[0])
        .filter("decision = 'aborted'")
        .select("epoch_id")
    ) == {(1,): 1}


def test_backlog_is_processed_one_batch_per_trigger_and_preserves_values(
    spark, log, tmp_path
):
    rows = [
        (feed, 1, offset, at(offset / 7), None, "é", "v\n")
        for feed in (1, 2)
        for offset in range(6)
    ]
    records_df = table(spark, "feed_records", rows)
    records_df.coalesce(1).write.parquet(log.path, partitionBy="feed_id")
    log.refresh()
    cursor = OffsetCursor(log, f"{tmp_path}/cursor", limit=2)
    paths = (f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    for num_batches in (1, 2):
        assert all([cursor.deliver() for _ in range(num_batches)])
        drain(cursor.start_copy(*paths))
    output_df = read_committed(spark, paths[0], provenance=True)
    assert to_multiset(output_df.select(*records_df.columns)) == to_multiset(records_df)
    assert to_multiset(output_df.select("epoch_id", "range_end")) == {
        (0, 1): 4,
        (1, 3): 4,
        (2, 5): 4,
    }


def test_reader_splits_large_file_across_tasks_and_prunes_row_groups(log, tmp_path):
    positions = [
        (feed, 1, 1000 * feed + offset) for feed in (1, 2) for offset in range(100)
    ]
    write_log_file(tmp_path / "the log" / "large.parquet", positions, row_group_size=10)
    write_log_file(tmp_path / "the log" / "later.parquet", [(1, 1, 5000)])
    log.refresh()
    cursor = OffsetCursor(log, f"{tmp_path}/cursor", limit=15)
    cursor.deliver()
    reader = StoredLogReader(
        f"{tmp_path}/cursor", cursor.stream().schema, split_bytes=10_000
    )
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    iter_batches = pq.ParquetFile.iter_batches
    with mock.patch.object(
        pq.ParquetFile, "iter_batches", autospec=True, side_effect=iter_batches
    ) as read_spy:
        offsets = Counter(
            offset
            for task in tasks
            for batch in reader.read(task)
            for offset in batch[2].to_pylist()
        )
    assert offsets == Counter([*range(1000, 1015), *range(2000, 2015)])
    assert len(tasks) > 1 and all(
        task.value.file.endswith("large.parquet") for task in tasks
    )
    assert sorted(
        row_group for call in read_spy.call_args_list for row_group in call.args[2]
    ) == [0, 1, 10, 11]


def test_rejects_non_positive_limit(log, tmp_path):
    write_log_file(tmp_path / "the log" / "a.parquet", [(1, 1, 1)])
    log.refresh()
    with pytest.raises(PySparkException, match="must be positive"):
        OffsetCursor(log, f"{tmp_path}/cursor", limit=0).deliver()
