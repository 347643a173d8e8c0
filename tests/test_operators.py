"""Tests for the operators' persisted output, idempotency and result invariants."""

from __future__ import annotations

import math
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablefeed import read_committed
from tablefeed.operators import checkpoints, console, feeds, lineage, marks, offsets
from tablefeed.operators.jobs import PAYLOAD_SCHEMA
from tablefeed.tables import RECORD_ID_COLUMNS, load_all
from tests.support import at, to_multiset, column, data_dir, records, table

DEEPLY_NESTED_JSON = "[" * 50_000 + "]" * 50_000


@contextmanager
def stopped_before_marks_move(module):
    """Simulate an application crash just before the offset marks are upserted."""
    with mock.patch.object(
        module, "upsert_epoch", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


def test_adjacent_offset_ranges_have_no_gaps_or_overlaps(spark, capsys):
    (log_df,) = load_all(spark, data_dir("sf0.001"), "feed_records")
    combined = to_multiset(offsets.read_offset_range(log_df, 3, 10)) + to_multiset(
        offsets.read_offset_range(log_df, 10, 25)
    )
    assert combined == to_multiset(offsets.read_offset_range(log_df, 3, 25))
    assert offsets.read_offset_range(log_df, 10, 10).isEmpty()
    offsets.read_offset_range(log_df, 3, 25).explain("formatted")
    assert (
        "GreaterThan(row_offset,3), LessThanOrEqual(row_offset,25)"
        in capsys.readouterr().out
    )


def test_open_ended_request_near_max_offset_does_not_overflow(spark):
    requests_df = table(spark, "replay_requests", [(1, 1, 2**63 - 3, None)])
    assert to_multiset(offsets.get_requested_ranges(requests_df)) == {
        (1, 1, 2**63 - 3, 2**63 - 1): 1
    }


def test_offset_vectors_decode_to_the_high_water_marks(spark):
    feeds_df = table(spark, "feeds", [(1, None, 3, 2, None)])
    log_df = records(spark, [1, 9, 4], partition=2).union(
        records(spark, [1], partition=3)
    )
    entries_df = offsets.build_offset_vectors(feeds_df, log_df).select(
        F.lit("job").alias("job_id"),
        F.lit(0).alias("epoch_id"),
        "offset_json",
        F.lit(True).alias("is_committed"),
    )
    decoded_df = checkpoints.decode_entries(entries_df).select(
        "source_partition", "end_offset"
    )
    assert sorted(to_multiset(decoded_df)) == [(1, 2), (2, 9), (3, 2)]


def test_payload_must_be_a_single_valid_json_object(spark, folder):
    # Synthetic payloads, most of them intentionally malformed.
    valid_payloads = {
        '\t{"reading":-0.0}\n': (None, -0.0),
        '{"metric":"1","metric":"1"}': ("1", None),
        '{"other":{"x":1,"x":2}}': (None, None),
        '{"metric":"m","end of text":"x","sealed":[1],"error":{"x":1,"x":2}}': (
            "m",
            None,
        ),
        '{"other":' + DEEPLY_NESTED_JSON + ',"metric":"m"}': ("m", None),
        '{"other":' + "9" * 2_000_000 + "}": (None, None),
    }
    invalid_payloads = [
        "{'metric':'a'}",
        '{"reading":NaN}',
        '{"reading":"NaN"}',
        '{"reading":""}',
        '{"reading":01}',
        '{"reading":1,}',
        '{"metric":{"x":1,"x":2}}',
        '{"metric":true}',
        '{"other":"raw\ttab"}',
        "{} {}",
        "{},{}",
        '{}],"other":[{}',
        "[{}]",
        '{}},"sealed":{"x":{}',
        '{},"x":{}',
        '{"metric":' + DEEPLY_NESTED_JSON + "}",
        '{"other":' + DEEPLY_NESTED_JSON[1:] + "}",
    ]
    rows = [
        (1, 1, offset, at(0), None, None, text)
        for offset, text in enumerate([*valid_payloads, *invalid_payloads])
    ]
    parsed = sorted(
        feeds.read_with_schema(
            table(spark, "feed_records", rows + rows), PAYLOAD_SCHEMA, folder
        ).collect()
    )
    assert [(row.is_valid, row.metric, row.reading) for row in parsed] == [
        *[(True, *values) for values in valid_payloads.values()],
        *[(False, None, None)] * len(invalid_payloads),
    ]
    assert math.copysign(1, parsed[0].reading) == -1
    assert column(read_committed(spark, folder), "string_value") == sorted(
        invalid_payloads
    )


def test_large_payload_is_parsed_without_truncation(spark):
    size = 21_000_000
    payload = F.concat(
        F.lit('{"note":"'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}')
    )
    parsed_df = feeds.parse_payloads(
        spark.range(size, size + 1).select(payload.alias("string_value")),
        PAYLOAD_SCHEMA,
    )
    assert to_multiset(parsed_df.select("is_valid", F.length("note"))) == {
        (True, size): 1
    }


def test_unreadable_checkpoint_entries_are_quarantined_with_raw_text(spark, folder):
    texts = ['{"rowNum":1}', '{"rowNum":', '{"partitionOffsets":[]}', None]
    log_df = table(
        spark,
        "checkpoint_log",
        [("job", epoch, at(0), text, True) for epoch, text in enumerate(texts)] * 2,
    )
    checkpoints.quarantine_unreadable(log_df, folder)
    assert to_multiset(
        read_committed(spark, folder).select("epoch_id", "offset_json")
    ) == {(1, texts[1]): 1, (3, None): 1}


def test_malformed_task_lines_are_quarantined(spark, folder):
    # Synthetic lines; the second and third are intentionally malformed.
    valid_line = "JobId: a | Partition: 0, AttemptNumber: 0 | *** [x] ***"
    texts = [valid_line, valid_line[:-1], valid_line + "\n", "unrelated", None]
    lines = [(1, line_no, text) for line_no, text in enumerate(texts)]
    console.quarantine_malformed_lines(table(spark, "console_lines", lines * 2), folder)
    assert column(read_committed(spark, folder), "line_no") == [1, 2]


def test_ingest_deduplicates_records_across_runs(spark, folder):
    feeds_df = table(spark, "feeds", [(1, None, 1, 0, None)])
    paths = (f"{folder}/table", f"{folder}/quarantine")
    for batch_offsets in ([0, 1, 1, 2], [0, 1, 2], [-1, 2, 3]):
        feeds.ingest(records(spark, batch_offsets), feeds_df, *paths)
    assert to_multiset(read_committed(spark, paths[0])) == to_multiset(
        records(spark, [1, 2, 3])
    )
    rejected_df = read_committed(spark, paths[1]).select("row_offset", "verdict")
    assert to_multiset(rejected_df) == {(-1, "before_start"): 1, (0, "before_start"): 1}


def test_trim_retains_records_needed_by_slowest_reader(spark, folder):
    mark_history = [
        (1, 1, 1, 3, at(0)),
        (2, 1, 1, 4, at(0)),
        (2, 1, 1, 2, at(1)),
        (1, 1, 2, 9, at(0)),
    ]
    marks_df = table(spark, "saved_marks", mark_history)
    marks.trim_feeds(
        marks_df,
        records(spark, [1, 2, 3, 3, 4]).union(records(spark, [1], partition=2)),
        folder,
    )
    assert to_multiset(read_committed(spark, folder).select(*RECORD_ID_COLUMNS)) == {
        (1, 1, 3): 1,
        (1, 1, 4): 1,
        (1, 2, 1): 1,
    }


def test_incremental_load_adds_no_duplicates_after_crash_between_commits(spark, folder):
    paths = f"{folder}/table", f"{folder}/marks"
    feeds.load_increment(records(spark, [1, 2]), *paths)
    with stopped_before_marks_move(feeds):
        feeds.load_increment(records(spark, [1, 2, 3]), *paths)
    assert feeds.load_increment(records(spark, [1, 2, 3, 4]), *paths) == 3
    loaded_df = read_committed(spark, paths[0]).select("row_offset", "run_no")
    assert sorted(to_multiset(loaded_df).elements()) == [(1, 1), (2, 1), (3, 2), (4, 3)]
    assert column(read_committed(spark, paths[1]), "mark_offset") == [4]


def test_repeated_fetches_deliver_each_record_exactly_once_after_crash(spark, folder):
    marks_df = table(spark, "saved_marks", [(7, 1, 1, 1, at(0))])
    feeds_df = table(spark, "feeds", [(1, None, 1, 0, 2)])
    paths = f"{folder}/fetched", f"{folder}/marks"
    with stopped_before_marks_move(marks):
        marks.fetch_and_advance(marks_df, feeds_df, records(spark, [1, 2]), *paths)
    log_df = records(spark, [1, 2, 70, 70, 900, 901])
    mark_updates = [
        marks.fetch_and_advance(marks_df, feeds_df, log_df, *paths).first()
        for _ in range(2)
    ]
    assert [
        (row.old_mark, row.new_mark, row.fetched_count) for row in mark_updates
    ] == [(1, 2, 1), (2, 900, 2)]
    assert column(read_committed(spark, paths[0]), "row_offset") == [2, 70, 900]
    assert column(read_committed(spark, paths[1]), "new_mark") == [900]


@pytest.mark.parametrize("length", [4, 5, 300])
def test_resolve_restart_chains_handles_any_length_and_cycles(spark, length):
    edges = [(str(i), str(i - 1)) for i in range(length)] + [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
    ]
    resolved_df = lineage.resolve_restart_chains(
        spark.createDataFrame(edges, "job_id STRING, resumed_from STRING")
    )
    expected = [(str(i), "0", i, length) for i in range(length)]
    expected += [(job, None, None, None) for job in "abc"]
    assert set(to_multiset(resolved_df).elements()) == set(expected)


def test_lineage_matches_breadth_first_search_with_limited_work_budget(spark):
    chain = [(f"step {i}", f"step {i + 1}") for i in range(12)]
    chain += [("step 2", "step 6"), ("step 12", "hub")]
    star = [
        edge for i in range(30) for edge in (("hub", f"leaf {i}"), (f"leaf {i}", "hub"))
    ]
    edges = chain + star
    expected = {}
    for source in {upstream for upstream, _ in edges}:
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            frontier, hops = {
                target for origin, target in edges if origin in frontier
            } - visited, hops + 1
            visited |= frontier
            expected.update({(source, target, hops): 1 for target in frontier})
    jobs_df = spark.createDataFrame(edges, "input_path STRING, target_path STRING")
    assert (
        to_multiset(lineage.find_downstream_folders(jobs_df, free_work=0)) == expected
    )
