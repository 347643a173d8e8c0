"""Repair conversations into an optional system turn followed by pairs of user and assistant turns.

The ``repair_grammar`` parser finds the minimum-cost edits. Each task processes one bounded-size part at
a time. Most conversations fit in one part and need a single shuffle. Longer ones are split into parts that
are parsed in parallel, and their chart cells are combined to determine each part's start and end phases.
"""

from __future__ import annotations

import hashlib
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablefeed.functions.integers import integer_divide
from tablefeed.llm import repair_grammar as grammar
from tablefeed.llm.stages import stage
from tablefeed.plans import lookup, materialize_counting, with_position

PART_ROWS = 1024
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_AUDIT_SCHEMA = ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "audit string"])
_REPAIR_SCHEMA = f"conv_id long, part long, parts long, {_AUDIT_SCHEMA}, messages array<struct<role: string, text: string>>"
_CELL_SCHEMA = (
    "conv_id long, part long, ways array<array<long>>, role string, turn long"
)
_CONTEXT_TYPE = "struct<phases: array<long>, role: string, turn: long>"
_PART, _ROW_ORDER = ["conv_id", "part"], ["turn", "role", "text"]


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Repair the conversations in ``turns``, which has the columns conv_id, turn, role and text.

    Returns one row per ``part_rows`` rows of a conversation: conv_id, the ``part`` index, the number of ``parts``,
    the repaired ``messages``, the edit script (``audit``), its ``cost``, and a count for each type of issue.

    A row counts under its first matching issue: ``blank``, ``duplicate`` if an earlier row has the same role and
    text, or ``truncated`` if it lacks sentence-ending punctuation. ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions. Roles are compared by first letter. Keeping a row (K) is free,
    changing its role (R) or inserting an empty turn (I) costs 2, and deleting a row (D) costs 3. Blank and
    duplicate rows are always deleted. A retained truncated row adds 1. Ties go to the smallest audit string.

    Rows are ordered by turn (nulls first), role and text. A null role or text is treated as empty, and rows
    with a null conv_id form one conversation. Repeated rows count as duplicates. Texts may have any length,
    other columns are ignored, and empty input returns an empty result.
    """
    rows = turns.select(
        # Wrap conv_id in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.col("turn").cast("long"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    oversized = rows.groupBy("key").count().where(F.col("count") > part_rows)
    oversized_counts, (has_oversized,) = materialize_counting(oversized, F.lit(True))
    parts = rows.join(oversized_counts, "key", "left_anti").select(
        "key.conv_id",
        F.lit(0).cast("long").alias("part"),
        F.lit(1).cast("long").alias("parts"),
        *_ROW_ORDER,
        F.lit(False).alias("came_before"),
        F.lit(None).cast(_CONTEXT_TYPE).alias("context"),
    )
    if has_oversized:
        parts = parts.unionByName(
            _with_context(
                _split_into_parts(lookup(rows, oversized_counts, ["key"]), part_rows)
            )
        )
    return _map_groups(
        parts, _PART, [*_ROW_ORDER, "came_before"], _repair_parts, _REPAIR_SCHEMA
    )


def summarize_repairs(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``repairs`` per conversation, with the SHA-256 of its messages as ``role:text`` lines.

    A conv_id in ``expected`` with no repairs gets zero counts, an empty audit and the digest of the empty string.
    Text is shuffled only for multi-part conversations, which are hashed incrementally.
    """
    lines = F.array_join(
        F.transform(
            "messages", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)
        ),
        "\n",
    )
    is_single_part = F.col("parts") == 1
    contents = F.when(is_single_part, F.sha2(lines, 256)).alias("digest"), F.when(
        ~is_single_part, lines
    ).alias("lines")
    parts = repairs.select(*_PART, *COUNT_COLUMNS, "audit", *contents)
    if expected is not None:
        expected_ids = expected.select(F.col("conv_id").cast("long")).distinct()
        default_rows = expected_ids.withColumns(
            {**dict.fromkeys(COUNT_COLUMNS, F.lit(0)), "audit": F.lit("")}
        )
        parts = parts.unionByName(default_rows, allowMissingColumns=True)
    return _map_groups(
        parts,
        ["conv_id"],
        ["part"],
        _aggregate_parts,
        f"conv_id long, {_AUDIT_SCHEMA}, repaired_sha256 string",
    )


def _split_into_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Split long conversations into parts by row position, and flag duplicates within and across parts."""
    content_hash = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    staged = stage(
        rows.withColumns(
            {"serial": F.monotonically_increasing_id(), "said": content_hash}
        )
    )
    ranked = with_position(staged, ["key"], [*_ROW_ORDER, "serial"], "position")
    occurrences = ranked.groupBy("key", "said").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    joined = lookup(
        ranked,
        occurrences.where(F.col("first") < F.col("last")),
        ["key", "said"],
        "left",
    )
    return stage(
        joined.select(
            "key.conv_id",
            integer_divide(F.col("position"), F.lit(part_rows)).alias("part"),
            integer_divide(F.col("count") + (part_rows - 1), F.lit(part_rows)).alias(
                "parts"
            ),
            *_ROW_ORDER,
            (F.col("position") > F.col("first")).eqNullSafe(True).alias("came_before"),
        )
    )


def _with_context(parts: DataFrame) -> DataFrame:
    """Add each part's context: its nonterminal in the conversation's best parse, and the preceding role and turn."""
    cells = _map_groups(
        parts, _PART, [*_ROW_ORDER, "came_before"], _parse_parts, _CELL_SCHEMA
    )
    contexts = _map_groups(
        cells,
        ["conv_id"],
        ["part"],
        _choose_phases,
        f"conv_id long, part long, context {_CONTEXT_TYPE}",
    )
    join_key = F.struct(*_PART).alias("key")
    return (
        parts.select("*", join_key)
        .join(contexts.select(join_key, "context"), "key")
        .drop("key")
    )


def _classify_turns(rows: Sequence[tuple]) -> tuple[str, Counter]:
    """Return a part's grammar terminals and its issue counts."""
    seen = set()
    terminals = []
    issue_counts = Counter()
    for row in rows:
        content = row.text.rstrip(WHITE_SPACE)
        if not content or row.came_before or (row.role, row.text) in seen:
            issue_counts["duplicate" if content else "blank"] += 1
            terminals.append(grammar.DOOMED)
        else:
            is_truncated = not content.endswith(SENTENCE_ENDS)
            issue_counts["truncated"] += is_truncated
            terminals.append(grammar.terminal(row.role, is_truncated))
            seen.add((row.role, row.text))
    if rows[0].part == rows[0].parts - 1:
        terminals.append(grammar.END)
    return "".join(terminals), issue_counts


def _parse_parts(parts: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """Yield each part's chart cell as (start phase, end phase, cost) candidates.

    Candidates are sorted by audit string, so the strings themselves do not need to be shuffled.
    """
    parser = grammar.ChartParser()
    for rows in map(list, parts):
        cell, last_row = parser.parse(_classify_turns(rows)[0]), rows[-1]
        candidates = [
            (*phases, cell[phases][0])
            for phases in sorted(cell, key=lambda phases: cell[phases][1])
        ]
        yield last_row.conv_id, last_row.part, candidates, last_row.role, last_row.turn


def _choose_phases(conversations: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """Combine the parts' chart cells and select the best parse, encoding each audit's rank as one character."""
    for parts in map(list, conversations):
        cells = [
            {
                (entry[0], entry[1]): (entry[2], chr(rank))
                for rank, entry in enumerate(part.ways)
            }
            for part in parts
        ]
        _, ranks = grammar.combine_all(cells)[grammar.START_SYMBOL]
        previous = None, None
        for part, rank in zip(parts, ranks):
            yield part.conv_id, part.part, (part.ways[ord(rank)][:2], *previous)
            previous = part.role, part.turn


def _repair_parts(parts: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    parser = grammar.ChartParser()
    for rows in map(list, parts):
        first = rows[0]
        phases, prev_role, prev_turn = (
            first.context.values()
            if first.context
            else (grammar.START_SYMBOL, None, None)
        )
        terminals, counts = _classify_turns(rows)
        counts["cost"], audit = parser.parse(terminals)[tuple(phases)]
        initials = [
            role[:1]
            for role in (prev_role, *(row.role for row in rows))
            if role is not None
        ]
        counts["illegal"] = sum(
            left + right not in VALID_ROLE_TRANSITIONS
            for left, right in pairwise(initials)
        )
        if turn_numbers := {prev_turn, *(row.turn for row in rows)} - {None}:
            counts["gaps"] = (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            )
        messages = _apply_edits(audit, rows, phases[0])
        yield first.conv_id, first.part, first.parts, *[
            counts[name] for name in COUNT_COLUMNS
        ], audit, messages


def _apply_edits(
    audit: str, rows: Sequence[tuple], phase: int
) -> list[tuple[str, str]]:
    remaining, messages = iter(rows), []
    for edit in audit:
        row = None if edit == grammar.INSERT else next(remaining)
        if edit != grammar.DELETE:
            phase, role = grammar.next_turn(
                phase, row.role if edit == grammar.KEEP else None
            )
            messages.append((role, row.text if row else ""))
    return messages


def _aggregate_parts(conversations: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    get_counts = attrgetter(*COUNT_COLUMNS)
    for parts in conversations:
        totals, audits, digest, hasher, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            None,
            hashlib.sha256(),
            "",
        )
        for part in parts:
            totals = [total + count for total, count in zip(totals, get_counts(part))]
            audits.append(part.audit)
            digest = part.digest
            if part.lines:
                hasher.update((separator + part.lines).encode())
                separator = "\n"
        yield part.conv_id, *totals, "".join(audits), digest or hasher.hexdigest()


def _map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    process_groups: Callable[[Iterable[Iterator[tuple]]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's sorted groups through ``process_groups``, avoiding a Python UDF call per group."""
    column_names, result_type = rows.columns, pa.struct(
        to_arrow_schema(StructType.fromDDL(schema))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type, buffer, should_flush = namedtuple("Row", column_names), [], False

        def iter_rows() -> Iterator[tuple]:
            nonlocal should_flush
            for batch in batches:
                yield from map(
                    row_type, *[column.to_pylist() for column in batch.columns]
                )
                should_flush = True

        # Flush after each input batch to limit buffered results to roughly one batch's worth of memory.
        for result in process_groups(
            group for _, group in groupby(iter_rows(), attrgetter(*keys))
        ):
            buffer.append(result)
            if should_flush:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, result_type))
                buffer, should_flush = [], False
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, result_type))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
