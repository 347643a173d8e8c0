"""Text formats for generated rows and console sink output."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row label templates for each source type.
BATCH_LABEL = "Partition: {partition} || Row {offset} of {end}"
MICROBATCH_LABEL = 'Partition: {partition} || Row {offset} in range of ({{"rowNum":{start}}} through {{"rowNum":{end}}}]'
CONTINUOUS_LABEL = (
    "Partition: {partition} || Row {offset} in range of {start} and {end}"
)
ANY_LABEL = "Partition: {partition} || Row {offset} {tail}"

# Console sink line templates. The "Commiting" misspelling matches existing logs.
TASK_LINE = (
    "JobId: {job} | Partition: {writer}, AttemptNumber: {attempt} | *** {body} ***"
)
ABORTED_BODY = ">>> ABORTED <<<"
BATCH_HEADER = (
    "{verb}: JobId = {job}, mode = {mode} with the following {count} commit messages"
)
STREAM_HEADER = "Commiting: queryId = {job}, epochId = {epoch}, mode = {mode}"
COMMIT_MESSAGE_LINE = "CommitMessage({job},{writer},{attempt})"
NULL_COMMIT_MESSAGE_LINE = "null"
COMMIT_VERB = "Commiting"
ABORT_VERB = "Aborting"

# Options for serializing rows to JSON losslessly, independent of the session config.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def format_template(template: str, **fields: Column) -> Column:
    """Format ``template`` for every row, taking each field from a column."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(fields[field].cast("string"))
    return F.concat(*parts)


def template_to_regex(template: str, **fields: str) -> str:
    """Convert ``template`` to a regular expression, taking each field's pattern from ``fields``."""
    return "".join(
        re.escape(literal) + (fields[field] if field else "")
        for literal, field, _, _ in Formatter().parse(template)
    )


def whole(pattern: str) -> str:
    """Anchor a regular expression to the entire string, with ``.`` also matching line breaks."""
    return rf"(?s)\A(?:{pattern})\z"


def row_text(*columns: Column) -> Column:
    """Format values as ``[a,b,null]`` on one line, escaping backslashes and line breaks."""
    text = F.concat_ws(
        ",", *[F.coalesce(column.cast("string"), F.lit("null")) for column in columns]
    )
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit("["), text, F.lit("]"))
