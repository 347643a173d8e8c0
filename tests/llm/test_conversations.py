"""Test conversation repair against a reference search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tablefeed.llm import repair_grammar as grammar
from tablefeed.llm.conversations import repair_conversations, summarize_repairs
from tests.llm.chats import TURNS_SCHEMA, find_min_cost_repair, build_expected_report

ROLES = [
    "user",
    "user",
    "user",
    "assistant",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Same.",
    "Same.",
    "Why? \r\n",
    "cut off",
    "no break. ",
    "😀",
    "long " * 40_000,
]


def generate_random_turns(seed: int, lengths: list[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, length in zip([None, *range(-3, len(lengths))], lengths):
        for position in range(length):
            turn = rng.choice([position, position, position, 2 * position, 3, None])
            text = rng.choice(
                [
                    f"Line {position}.",
                    f"Line {position}!",
                    f"Line {position}",
                    rng.choice(EDGE_CASE_TEXTS),
                ]
            )
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1, 1, 1, 1, 1, 2]
            )
    rng.shuffle(rows)
    return rows


def test_parser_finds_min_cost_and_smallest_audit_for_all_short_conversations():
    parser = grammar.ChartParser()
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for length in range(5):
        for terminals in map("".join, itertools.product("suaoxSUAO", repeat=length)):
            texts = [
                "" if symbol == "x" else f"{position}{'.' * symbol.islower()}"
                for position, symbol in enumerate(terminals)
            ]
            messages = [
                (roles[symbol.lower()], text) for symbol, text in zip(terminals, texts)
            ]
            assert (
                parser.parse(terminals + grammar.END)[grammar.START_SYMBOL]
                == find_min_cost_repair(messages)[:2]
            )


def test_single_split_of_long_span_matches_full_chart_parse():
    terminals = "".join(random.Random(1).choices("suuuaaaoxUA", k=60))
    expected = grammar.ChartParser(chart_rows=60).parse(terminals)
    assert all(
        grammar.ChartParser(chart_rows=num_rows).parse(terminals) == expected
        for num_rows in (1, 7, grammar.CHART_ROWS)
    )


def test_repair_keeps_relabels_deletes_and_inserts_messages(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi."),
        ("user", "Hi."),
        ("tool", "Hello."),
        ("user", "Bye."),
    ]
    turns_df = spark.createDataFrame(
        [(1, 2 * position, *message) for position, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    [repair] = repair_conversations(turns_df).collect()
    assert (
        repair.audit,
        repair.cost,
        repair.gaps,
        repair.duplicate,
        repair.truncated,
    ) == ("KKDRKI", 8, 4, 1, 1)
    assert repair.messages == [
        *messages[:2],
        ("assistant", "Hello."),
        messages[4],
        ("assistant", ""),
    ]


@pytest.mark.parametrize("part_rows", [1024, 3])
def test_edge_case_repairs_match_reference_regardless_of_part_size(spark, part_rows):
    rows = generate_random_turns(part_rows, [9, *range(1, 13), *range(1, 13), 150])
    conflicting_columns = dict.fromkeys(
        ["key", "part", "count", "audit", "position", "context"], F.lit("extra")
    )
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    expected_ids_df = spark.createDataFrame([(5,), (5,), (999,)], "conv_id int")
    report = summarize_repairs(
        repair_conversations(turns_df, part_rows), expected_ids_df
    ).collect()
    assert (
        set(map(tuple, report)) == build_expected_report(rows, (999,))
        and len(report) == 27
    )


def test_splits_large_conversation_with_duplicate_turn_numbers_into_bounded_parts(
    spark,
):
    text = F.when(F.col("id") % 2 == 0, "Again.").otherwise(
        F.concat(F.col("id").cast("string"), F.lit("."))
    )
    turns_df = (
        spark.range(20_000)
        .select(F.lit(1), F.lit(0), F.lit("user"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    parts = repair_conversations(turns_df, part_rows=500).drop("messages").collect()
    assert sorted(part.part for part in parts) == list(range(40))
    assert {len(part.audit.replace("I", "")) for part in parts} == {500}
    assert sum(part.duplicate for part in parts) == 9_999
    assert sum(part.cost for part in parts) == 3 * 9_999 + 2 * 5_001


def test_empty_input_returns_no_repairs(spark):
    turns_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert summarize_repairs(repair_conversations(turns_df), turns_df).collect() == []
