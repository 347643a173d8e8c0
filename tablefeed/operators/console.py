"""Parse rows and commit decisions from raw console sink output.

A line is parsed only if it fully matches one of the patterns. Log delivery is at-least-once, so duplicate
lines (same log_id and line_no) are dropped, after parsing has reduced their size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions import text
from tablefeed.functions.bitmaps import bit_mask, word_index
from tablefeed.functions.once import with_column_once
from tablefeed.functions.text import format_template, template_to_regex, whole
from tablefeed.operators.commits import is_commit
from tablefeed.plans import lookup, with_preceding
from tablefeed.sinks.ledger import JOB_ID
from tablefeed.sinks.writing import write_audited

LINE_KEY = ["log_id", "line_no"]
TASK_TYPES = {"job_id": "string", "partition_id": "int", "attempt_number": "int"}
TASK_COLUMNS = list(TASK_TYPES)

JOB = f"({JOB_ID.pattern})"
MODE_PATTERN = "([A-Za-z]+)"
UNSIGNED_INT_PATTERN = "([0-9]{1,9})"
SIGNED_INT_PATTERN = "(-?[0-9]{1,9})"
BODY_PATTERN = rf"(\[.*\]|{re.escape(text.ABORTED_BODY)})"
VERB_PATTERN = f"({text.COMMIT_VERB}|{text.ABORT_VERB})"

TASK_LINE_PREFIX = text.TASK_LINE.partition("{")[0]
TASK_LINE_PATTERN = template_to_regex(
    text.TASK_LINE,
    job=JOB,
    writer=UNSIGNED_INT_PATTERN,
    attempt=UNSIGNED_INT_PATTERN,
    body=BODY_PATTERN,
)
BATCH_HEADER_PATTERN = template_to_regex(
    text.BATCH_HEADER,
    verb=VERB_PATTERN,
    job=JOB,
    mode=MODE_PATTERN,
    count=UNSIGNED_INT_PATTERN,
)
STREAM_HEADER_PATTERN = template_to_regex(
    text.STREAM_HEADER, job=JOB, epoch=UNSIGNED_INT_PATTERN, mode=MODE_PATTERN
)
RECEIPT_LINE_PATTERN = template_to_regex(
    text.COMMIT_MESSAGE_LINE,
    job=JOB,
    writer=UNSIGNED_INT_PATTERN,
    attempt=UNSIGNED_INT_PATTERN,
)
ANY_LABEL_PATTERN = template_to_regex(
    text.ANY_LABEL, partition=UNSIGNED_INT_PATTERN, offset=SIGNED_INT_PATTERN, tail=".*"
)
LABEL_PATTERNS = {
    source_kind: template_to_regex(
        template,
        partition=UNSIGNED_INT_PATTERN,
        offset=SIGNED_INT_PATTERN,
        start=SIGNED_INT_PATTERN,
        end=SIGNED_INT_PATTERN,
    )
    for source_kind, template in (
        ("batch", text.BATCH_LABEL),
        ("microbatch", text.MICROBATCH_LABEL),
        ("continuous", text.CONTINUOUS_LABEL),
    )
}


def match_task_lines(lines: DataFrame) -> DataFrame:
    """Filter to row and abort lines, adding line_kind, the task columns and row_text. Duplicates are preserved."""
    body = F.col("body")
    is_row = body != text.ABORTED_BODY
    matched = _extract_fields(
        lines, "line_text", TASK_LINE_PATTERN, **TASK_TYPES, body="string"
    )
    return matched.select(
        *lines.columns,
        F.when(is_row, "row").otherwise("abort").alias("line_kind"),
        *TASK_COLUMNS,
        F.when(is_row, F.substring(body, 2, F.length(body) - 2)).alias("row_text"),
    )


def parse_task_lines(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate task lines, returning one row per logged row or task abort."""
    return match_task_lines(lines).drop("line_text").distinct()


def quarantine_malformed_lines(lines: DataFrame, path: str) -> None:
    """Write the lines that begin like a task's but are cut off or garbled to the audited folder at ``path``."""
    line = F.col("line_text")
    malformed = lines.filter(
        line.startswith(TASK_LINE_PREFIX) & ~line.rlike(whole(TASK_LINE_PATTERN))
    )
    write_audited(malformed.distinct(), path, "overwrite")


def parse_decisions(lines: DataFrame) -> DataFrame:
    """Return one row per header, counting the commit messages up to the next header in the same log.

    Streaming aborts and commits share a header format, so an abort can only be detected by a failed
    task's null commit message.
    """
    line = F.col("line_text")
    combined_pattern = "|".join(
        [
            BATCH_HEADER_PATTERN,
            STREAM_HEADER_PATTERN,
            RECEIPT_LINE_PATTERN,
            text.NULL_COMMIT_MESSAGE_LINE,
        ]
    )
    is_header = line.rlike(whole(f"{BATCH_HEADER_PATTERN}|{STREAM_HEADER_PATTERN}"))
    lines_with_header = with_preceding(
        lines.filter(line.rlike(whole(combined_pattern))).distinct(),
        ["log_id"],
        F.col("line_no"),
        {"above": (F.max, F.when(is_header, F.struct("line_no", "line_text")))},
    )
    header = F.when(is_header, F.struct("line_no", "line_text")).otherwise(
        F.col("above")
    )
    messages = lines_with_header.select(
        "log_id",
        header.alias("header"),
        _extract_group(line, RECEIPT_LINE_PATTERN, 1).alias("receipt_job"),
        (line == text.NULL_COMMIT_MESSAGE_LINE).alias("is_null"),
    )
    header_text = F.col("header.line_text")
    job_id = F.coalesce(
        _extract_group(header_text, BATCH_HEADER_PATTERN, 2),
        _extract_group(header_text, STREAM_HEADER_PATTERN, 1),
    )
    message_counts = (
        messages.filter(F.col("header").isNotNull())
        .groupBy("log_id", "header")
        .agg(
            F.count_if(F.col("receipt_job") == job_id).alias("receipt_count"),
            F.count_if("is_null").alias("null_receipts"),
        )
    )
    is_aborted = header_text.startswith(text.ABORT_VERB) | (F.col("null_receipts") > 0)
    return message_counts.select(
        "log_id",
        "header.line_no",
        job_id.alias("job_id"),
        _extract_group(header_text, STREAM_HEADER_PATTERN, 2)
        .cast("long")
        .alias("epoch_id"),
        F.coalesce(
            _extract_group(header_text, BATCH_HEADER_PATTERN, 3),
            _extract_group(header_text, STREAM_HEADER_PATTERN, 3),
        ).alias("write_mode"),
        _extract_group(header_text, BATCH_HEADER_PATTERN, 4)
        .cast("int")
        .alias("declared_receipts"),
        "receipt_count",
        "null_receipts",
        F.when(is_aborted, "aborted").otherwise("committed").alias("decision"),
    )


def format_decisions(decisions: DataFrame) -> DataFrame:
    """Format each decision's header and commit messages as a separate log. Inverse of ``parse_decisions``.

    ``decisions`` must have the commit_log columns, write_mode and the is_stream flag.
    """
    job_id = F.col("job_id")
    mode = F.col("write_mode")
    messages = F.coalesce("receipts", F.array())
    verb = F.when(is_commit(), text.COMMIT_VERB).otherwise(text.ABORT_VERB)
    header = F.when(
        F.col("is_stream"),
        format_template(
            text.STREAM_HEADER, job=job_id, epoch=F.col("epoch_id"), mode=mode
        ),
    )
    header = header.otherwise(
        format_template(
            text.BATCH_HEADER, verb=verb, job=job_id, mode=mode, count=F.size(messages)
        )
    )

    def format_commit_message(message: Column) -> Column:
        line = format_template(
            text.COMMIT_MESSAGE_LINE,
            job=job_id,
            writer=message["partition_id"],
            attempt=message["attempt_number"],
        )
        return F.coalesce(line, F.lit(text.NULL_COMMIT_MESSAGE_LINE))

    lines = F.posexplode(
        F.concat(F.array(header), F.transform(messages, format_commit_message))
    ).alias("index", "line_text")
    return decisions.select("commit_id", lines).select(
        F.col("commit_id").alias("log_id"),
        (F.col("index") + 1).cast("long").alias("line_no"),
        "line_text",
    )


def recover_committed_rows(lines: DataFrame) -> DataFrame:
    """Return the logged rows of attempts with a commit message, for batch jobs that committed and never aborted."""
    committed_jobs = (
        _extract_fields(
            lines, "line_text", BATCH_HEADER_PATTERN, verb="string", job_id="string"
        )
        .groupBy("job_id")
        .agg(F.bool_and(F.col("verb") == text.COMMIT_VERB).alias("committed"))
        .filter("committed")
    )
    messages = _extract_fields(lines, "line_text", RECEIPT_LINE_PATTERN, **TASK_TYPES)
    accepted_attempts = lookup(
        messages.select(*TASK_COLUMNS).distinct(),
        committed_jobs,
        ["job_id"],
        "left_semi",
    )
    rows = match_task_lines(lines).filter(F.col("line_kind") == "row")
    return (
        lookup(rows, accepted_attempts, TASK_COLUMNS, "left_semi")
        .select(*LINE_KEY, *TASK_COLUMNS, "row_text")
        .distinct()
    )


def decode_labels(lines: DataFrame) -> DataFrame:
    """Parse each logged label's source kind, partition, offset and range, and flag whether the offset is in range."""
    label = F.col("row_text")
    source_kind = F.coalesce(
        *[
            F.when(label.rlike(whole(pattern)), name)
            for name, pattern in LABEL_PATTERNS.items()
        ]
    )
    numbers = F.col("numbers")
    offset = F.get(numbers, 1)
    end = F.try_element_at(numbers, F.lit(-1))
    start = F.when(F.col("source_kind") == "batch", 0).otherwise(F.get(numbers, 2))
    labels = (
        with_column_once(match_task_lines(lines), "source_kind", source_kind)
        .filter(F.col("source_kind").isNotNull())
        .withColumn(
            "numbers",
            F.regexp_extract_all(label, F.lit(SIGNED_INT_PATTERN)).cast("array<long>"),
        )
    )
    return labels.select(
        *LINE_KEY,
        "job_id",
        "source_kind",
        F.get(numbers, 0).cast("int").alias("source_partition"),
        offset.alias("row_offset"),
        start.alias("range_start"),
        end.alias("range_end"),
        ((start < offset) & (offset <= end)).alias("in_range"),
    ).distinct()


def audit_label_sequences(lines: DataFrame) -> DataFrame:
    """Return the logged offset range and the missing and duplicate counts per job and source partition."""
    group_keys = ["job_id", "source_partition"]
    offset = F.col("row_offset")
    labels = _extract_fields(
        match_task_lines(lines),
        "row_text",
        ANY_LABEL_PATTERN,
        source_partition="int",
        row_offset="long",
    )
    bitmap_stats = (
        labels.select(*LINE_KEY, *group_keys, offset)
        .distinct()
        .groupBy(*group_keys, word_index(offset))
        .agg(
            F.min(offset).alias("low"),
            F.max(offset).alias("high"),
            F.count("*").alias("lines"),
            F.bit_count(F.bit_or(bit_mask(offset))).alias("offsets"),
        )
    )
    return bitmap_stats.groupBy(*group_keys).agg(
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        F.sum("lines").alias("line_count"),
        (F.max("high") - F.min("low") + 1 - F.sum("offsets")).alias("missing_offsets"),
        (F.sum("lines") - F.sum("offsets")).alias("repeated_lines"),
    )


def _extract_fields(
    rows: DataFrame, column: str, pattern: str, **field_types: str
) -> DataFrame:
    """Filter to rows whose ``column`` matches ``pattern``, adding its leading capture groups as typed columns.

    A single regexp_replace both tests the pattern and extracts the groups: a string gets shorter if and
    only if it matches. Only the last extracted group may contain spaces.
    """
    replacement = " ".join(
        f"${group_index}" for group_index in range(1, len(field_types) + 1)
    )
    replaced = with_column_once(
        rows, "groups", F.regexp_replace(column, whole(pattern), replacement)
    )
    matched = replaced.filter(F.octet_length("groups") < F.octet_length(column))
    field_columns = [
        F.col("parts")[index].cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(field_types.items())
    ]
    return with_column_once(
        matched, "parts", F.split("groups", " ", len(field_types))
    ).select(*rows.columns, *field_columns)


def _extract_group(line: Column, pattern: str, group_index: int) -> Column:
    """Return a capture group of ``pattern``, or null if ``line`` does not fully match."""
    return F.nullif(F.regexp_extract(line, whole(pattern), group_index), F.lit(""))
