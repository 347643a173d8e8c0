"""Tests for the offset index over log files: index entries, file pruning and read results."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame

from tablefeed.operators import file_index, jobs
from tablefeed.operators.file_index import IndexedLog, append_by_day
from tablefeed.operators.marks import read_since_marks
from tablefeed.operators.offsets import replay_ranges
from tablefeed.plans import join_overlaps
from tests.odd_tables import BOUNDARY_VALUES
from tests.support import at, to_multiset, column, write_log_file, table

FEED_IDS = range(20)


def opened(df: DataFrame, log_dir: Path) -> list[Path]:
    files = (Path(unquote(urlparse(file).path)) for file in df.inputFiles())
    return sorted(file for file in files if file.is_relative_to(log_dir))


def write_days(log_dir: Path, days: range) -> None:
    """Write ten offsets per feed per day, with feeds spaced so that every file spans nearly the full offset range."""
    for day in days:
        positions = [
            (feed, 1, 1000 * feed + 10 * day + step)
            for feed in FEED_IDS
            for step in range(1, 11)
        ]
        write_log_file(log_dir / f"day-{day:02}.parquet", positions)


def test_scan_size_for_recent_offsets_is_stable_when_history_grows_tenfold(
    spark, tmp_path
):
    log = IndexedLog(spark, f"{tmp_path}/log", f"{tmp_path}/index")
    file_sizes = []
    for days in (range(4), range(4, 40)):
        write_days(tmp_path / "log", days)
        with mock.patch.object(
            IndexedLog, "open", autospec=True, side_effect=IndexedLog.open
        ) as open_spy:
            assert log.refresh() == len(days)
        assert sorted(Path(file).stem for file in open_spy.call_args.args[1]) == [
            f"day-{day:02}" for day in days
        ]

        end_offsets = {feed: 1000 * feed + 10 * days.stop for feed in FEED_IDS}
        marks_df = table(
            spark,
            "saved_marks",
            [(7, feed, 1, end - 3, at(0)) for feed, end in end_offsets.items()],
        )
        requests_df = table(
            spark,
            "replay_requests",
            [(feed, feed, end - 3, end + 9) for feed, end in end_offsets.items()],
        )
        for result_df in (
            read_since_marks(marks_df, table(spark, "feeds", []), log),
            replay_ranges(requests_df, log),
        ):
            assert column(result_df, "row_offset") == [
                end - lag for end in end_offsets.values() for lag in (2, 1, 0)
            ]
            [file] = opened(result_df, tmp_path / "log")
            file_sizes.append(file.stat().st_size)
    assert max(file_sizes) < 1.1 * min(file_sizes)


def test_jobs_share_one_index_and_extend_it_only_for_new_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_index, "MAX_TABLES", 1)
    write_days(tmp_path / "feed_records.parquet", range(3))
    table(spark, "replay_requests", [(1, 2, 2015, 2035)]).write.parquet(
        f"{tmp_path}/replay_requests.parquet"
    )
    for _ in range(2):
        assert jobs.offset_range_read(spark, str(tmp_path)).count() == 15
    assert IndexedLog.of_table(spark, str(tmp_path)).version == 1
    write_days(tmp_path / "feed_records.parquet", range(3, 5))
    result_df = jobs.offset_range_read(spark, str(tmp_path))
    assert result_df.count() == 20
    assert [
        file.stem for file in opened(result_df, tmp_path / "feed_records.parquet")
    ] == ["day-01", "day-02", "day-03"]


def test_index_handles_special_characters_empty_files_duplicates_and_rewrites(
    spark, tmp_path
):
    log_dir = tmp_path / "a log 100%"
    large_offset = 2**40
    write_log_file(
        log_dir / "feed_id=1" / "[a] {b}.parquet",
        [(1, 1, 1), (1, 1, 5), (1, 1, large_offset)],
        without="feed_id",
    )
    write_log_file(
        log_dir / "feed_id=1" / "copy.parquet",
        [(1, 1, 5), (1, 2, 5)],
        without="feed_id",
    )
    write_log_file(log_dir / "feed_id=2" / "empty.parquet", [], without="feed_id")
    log = IndexedLog(spark, str(log_dir), f"{tmp_path}/index")
    assert (log.refresh(), log.refresh()) == (3, 0)

    requests_df = table(
        spark,
        "replay_requests",
        [(1, 1, -large_offset, 2 * large_offset), (2, 1, 10_000, 20_000), (3, 2, 0, 9)],
    )
    replayed_df = replay_ranges(requests_df, log)
    assert sorted(replayed_df.select("source_partition", "row_offset").collect()) == [
        (1, 1),
        (1, 5),
        (1, large_offset),
        (2, 5),
    ]
    assert to_multiset(replayed_df) == to_multiset(
        replay_ranges(requests_df, spark.read.schema(log.schema).parquet(str(log_dir)))
    )
    assert (
        opened(replay_ranges(requests_df.filter("replay_id > 1"), log), log_dir) == []
    )

    write_log_file(
        log_dir / "feed_id=1" / "copy.parquet", [(1, 3, 70_000)], without="feed_id"
    )
    assert log.refresh() == 1
    assert to_multiset(log.entries().drop("file", "file_bytes")) == {
        (1, 1, 1, large_offset): 1,
        (1, 3, 70_000, 70_000): 1,
    }


def test_only_high_volume_feeds_are_split_by_partition_within_a_day(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes = {1: 40, 2: 2}
    rows = [
        (feed, partition, offset, at(1440 * (offset % 2)), None, None, "")
        for feed, size in partition_sizes.items()
        for partition in range(8)
        for offset in range(size)
    ]
    log = IndexedLog(spark, f"{tmp_path}/log", f"{tmp_path}/index")
    append_by_day(table(spark, "feed_records", rows), log.path, feed_rows=100)
    log.refresh()
    entries = log.entries().collect()
    files_per_feed = Counter(
        feed for feed, _ in {(entry.feed_id, entry.file) for entry in entries}
    )
    assert (
        len(entries) == 2 * 8 * 2 and files_per_feed[1] > 4 and files_per_feed[2] == 2
    )


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(1)
    bounds = [
        [rng.choice(BOUNDARY_VALUES) + rng.randint(-3, 3) for _ in range(2)]
        for _ in range(300)
    ]
    ranges = [(i % 3, i, *pair) for i, pair in enumerate(bounds[:150])]
    spans = [(i % 4, i, *sorted(pair)) for i, pair in enumerate(bounds[150:])]
    expected = Counter(
        (range_id, span_id)
        for key, range_id, start, end in ranges
        for span_key, span_id, low, high in spans
        if key == span_key and max(start + 1, low) <= min(end, high)
    )
    joined_df = join_overlaps(
        spark.createDataFrame(
            ranges, "key INT, asked INT, range_start BIGINT, range_end BIGINT"
        ),
        spark.createDataFrame(
            spans, "key INT, held INT, low_offset BIGINT, high_offset BIGINT"
        ),
        ["key"],
    )
    assert to_multiset(joined_df.select("asked", "held")) == expected


def test_overlap_join_is_not_quadratic_for_a_single_join_key(spark):
    starts_df = spark.range(0, 3 * 10**9, 10**4)
    ranges_df = starts_df.selectExpr(
        "sign(id + 1) AS key", "id + 9000 AS range_start", "id + 11000 AS range_end"
    )
    spans_df = starts_df.selectExpr(
        "sign(id + 1) AS key", "id AS low_offset", "id + 9999 AS high_offset"
    )
    assert join_overlaps(ranges_df, spans_df, ["key"]).count() == 2 * 300_000 - 1
