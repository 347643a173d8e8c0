"""Reading the rows, decisions and receipts of audited folders."""

from __future__ import annotations

import json
import posixpath
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefeed.functions.names import null_safe_key, quoted
from tablefeed.plans import lookup, narrowed, union_all
from tablefeed.session import qualify
from tablefeed.sinks.formats import AUDIT_SCHEMA
from tablefeed.sinks.ledger import COMMITTED, Entry, Ledger, first_per_epoch
from tablefeed.sinks.summaries import AUDIT_PREFIX
from tablefeed.tables import ATTEMPT_COLUMNS, EPOCH_COLUMNS

DECISION_SCHEMA = """
    commit_id BIGINT, job_id STRING, epoch_id BIGINT, decision STRING, decided_at TIMESTAMP, task_count INT,
    receipts ARRAY<STRUCT<partition_id: INT, attempt_number: INT, row_count: BIGINT, file: STRING, checksum: STRING>>,
    write_mode STRING, file_format STRING, schema_json STRING, keys ARRAY<STRING>"""
TASK_ABORT_SCHEMA = """
    job_id STRING, epoch_id BIGINT, partition_id INT, attempt_number INT, aborted_at TIMESTAMP,
    row_count BIGINT, error STRING"""
_ORDER, _KEY, _UPDATED = (
    f"{AUDIT_PREFIX}{name}" for name in ("order", "key", "updated")
)


def open_ledger(spark: SparkSession, path: str) -> Ledger:
    """The ledger of the audited folder at ``path``."""
    return Ledger(qualify(spark, path))


def read_committed(
    spark: SparkSession, path: str, *, provenance: bool = False
) -> DataFrame:
    """Read the folder's current snapshot as a plain Parquet scan with pushdown and pruning.

    With ``provenance``, job_id, epoch_id, partition_id and attempt_number are appended to the data columns. They
    identify the row's original writer and are preserved by compaction. Columns are matched by name, and are null
    for rows written without them. A row is excluded only if a later update contains its key. A text folder has
    a single column, line_text. Later commits do not affect the returned DataFrame.
    """
    ledger = open_ledger(spark, path)
    return select_output_columns(
        merge_commits(spark, ledger, ledger.read(ledger.live_commits())), provenance
    )


def read_groups(spark: SparkSession, path: str, groups_df: DataFrame) -> DataFrame:
    """Read the current rows that match a row of ``groups_df`` on all its columns, using null-safe equality.

    The group values are pushed down to the scan, and unmatched rows are dropped before updates are applied.
    """
    ledger = open_ledger(spark, path)
    return select_output_columns(
        merge_commits(spark, ledger, ledger.read(ledger.live_commits()), groups_df)
    )


def merge_commits(
    spark: SparkSession,
    ledger: Ledger,
    commits: Sequence[dict],
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Merge ``commits`` (ordered oldest first), dropping superseded rows and filtering by ``groups_df`` if given.

    Rows from the latest update and subsequent commits cannot have been superseded, so they skip the update join.
    """
    filter_groups = (
        (lambda df: df) if groups_df is None else _build_group_filter(groups_df)
    )
    updates, last_update = defaultdict(list), 0
    for index, commit in enumerate(commits[1:], start=1):
        if commit["keys"]:
            updates[tuple(commit["keys"]), commit.get("match_nulls", True)].append(
                commit
            )
            last_update = index
    if not updates:
        return filter_groups(scan_commits(spark, ledger, commits))
    # Each split includes the other's commits as stubs with no files, so both get the folder's full schema.
    stubs = [restrict_to_files(commit, ()) for commit in commits]
    splits = [*commits[:last_update], *stubs[last_update:]], [
        *stubs[:last_update],
        *commits[last_update:],
    ]
    older_df, newer_df = (
        filter_groups(scan_commits(spark, ledger, split)) for split in splits
    )
    for (keys, _), update_commits in updates.items():
        updates_df = get_superseding_rows(
            scan_commits(spark, ledger, update_commits), update_commits[0]
        )
        if groups_df is not None and set(groups_df.columns) <= set(keys):
            updates_df = filter_groups(updates_df)
        older_df = _drop_superseded_rows(older_df, updates_df, keys)
    return union_all([older_df, newer_df])


def read_epoch(spark: SparkSession, path: str, job_id: str, epoch_id: int) -> DataFrame:
    """Read the rows a job committed in one epoch, including replaced rows, without listing the log."""
    entry = open_ledger(spark, path).commit_of(job_id, epoch_id)
    return read_commits(spark, path, [entry] if entry else [])


def read_epochs(
    spark: SparkSession, path: str, job_id: str, first_epoch: int
) -> DataFrame:
    """Read the rows a job committed from ``first_epoch`` onward, including replaced rows."""
    job_entries = (
        entry for entry in open_ledger(spark, path).commits() if entry.job_id == job_id
    )
    return read_commits(
        spark, path, [entry for entry in job_entries if entry.epoch_id >= first_epoch]
    )


def read_commits(
    spark: SparkSession,
    path: str,
    entries: Iterable[Entry],
    *,
    provenance: bool = False,
) -> DataFrame:
    """Read the rows written by the given commits."""
    ledger = open_ledger(spark, path)
    return select_output_columns(
        scan_commits(spark, ledger, ledger.read(first_per_epoch(entries))), provenance
    )


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per commit or abort. Includes the commit_log columns, so audits can run on the result."""
    return _read_json_metadata(spark, open_ledger(spark, path), "log", DECISION_SCHEMA)


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per writer for each decision. The task columns are null for failed writers.

    If the write stored checksums, the file-level checksum is included as two sums of 16 hex digits each.
    """
    return read_decisions(spark, path).select(
        "commit_id",
        "job_id",
        "epoch_id",
        "write_mode",
        "decision",
        "task_count",
        F.inline_outer("receipts"),
    )


def read_task_aborts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per task attempt that failed while writing. A lost executor leaves no abort record."""
    return _read_json_metadata(
        spark, open_ledger(spark, path), "aborts", TASK_ABORT_SCHEMA
    )


def read_abort_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the abort line of each task attempt that failed while writing to a text folder, as line_text."""
    paths = _get_nonempty_dir_paths(open_ledger(spark, path), "abort-lines")
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).toDF(
        "line_text"
    )


def unreferenced_files(spark: SparkSession, path: str) -> DataFrame:
    """List data files that no live commit references, with their task attempt and size, for retention jobs.

    The reason is ``replaced`` if an earlier commit referenced the file, ``superseded`` if its epoch committed
    other attempts, ``aborted`` if its epoch only aborted, and ``undecided`` otherwise. Check modified_at before
    deleting: files from in-progress writes are also undecided, and readers may still be using replaced files.
    """
    ledger = open_ledger(spark, path)
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_get_nonempty_dir_paths(ledger, "data"))
    )
    relative_path = F.substring_index("path", "/", -4)
    path_parts = F.split(relative_path, "/")
    name_parts = F.split(F.substring_index("path", "/", -1), "-")
    attempt_values = (
        path_parts[1],
        path_parts[2].cast("long"),
        name_parts[0].cast("int"),
        name_parts[1].cast("int"),
    )
    files_df = listing_df.select(
        relative_path.alias("file"),
        "path",
        *[
            value.alias(column)
            for column, value in zip(ATTEMPT_COLUMNS, attempt_values)
        ],
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    is_live = F.col("commit_id").isin(
        [entry.commit_id for entry in ledger.live_commits()]
    )
    is_committed = F.col("decision") == COMMITTED
    committed_df = (
        read_receipts(spark, path)
        .filter(is_committed)
        .groupBy("file")
        .agg(F.bool_or(is_live).alias("is_live"))
    )
    epochs_df = (
        read_decisions(spark, path)
        .groupBy(*EPOCH_COLUMNS)
        .agg(F.bool_or(is_committed).alias("is_committed"))
    )
    reason = (
        F.when(~F.col("is_live"), "replaced")
        .when(F.col("is_committed"), "superseded")
        .when(~F.col("is_committed"), "aborted")
        .otherwise("undecided")
    )
    unreferenced_df = files_df.join(committed_df, "file", "left").filter(
        ~F.col("is_live").eqNullSafe(True)
    )
    status_df = lookup(unreferenced_df, epochs_df, EPOCH_COLUMNS, "left")
    return status_df.select(
        "path", reason.alias("reason"), "bytes", "modified_at", *ATTEMPT_COLUMNS
    )


def scan_commits(
    spark: SparkSession, ledger: Ledger, commits: Sequence[dict]
) -> DataFrame:
    """Scan the committed files as stored. As with any scan, only the file paths pass through the driver."""
    if not commits:
        raise FileNotFoundError(f"{ledger.folder.uri} holds no such committed write")
    paths_by_layout = defaultdict(list)
    for commit in commits:
        paths_by_layout[
            commit["file_format"], commit["schema_json"]
        ] += _get_receipt_paths(ledger, commit, "file")
    return union_all(
        _scan_files(spark, *layout, paths) for layout, paths in paths_by_layout.items()
    )


def scan_summaries(
    spark: SparkSession,
    ledger: Ledger,
    commits: Sequence[dict],
    kind: str,
    schema: StructType | str,
) -> DataFrame:
    """Scan the summaries of one kind listed in the commits' receipts. Each has the same name as its data file."""
    return spark.read.schema(schema).parquet(
        *[
            path
            for commit in commits
            for path in _get_receipt_paths(ledger, commit, kind)
        ]
    )


def restrict_to_files(commit: dict, file_names: Container[str]) -> dict:
    """Return a copy of ``commit`` with only the receipts for the data files in ``file_names``."""
    receipts = [
        receipt
        for receipt in commit["receipts"]
        if posixpath.basename(receipt.get("file", "")) in file_names
    ]
    return {**commit, "receipts": receipts}


def get_superseding_rows(df: DataFrame, update_commit: dict) -> DataFrame:
    """Return the rows of an update that supersede earlier rows with the same key."""
    for name in () if update_commit.get("match_nulls", True) else update_commit["keys"]:
        df = df.filter(quoted(name).isNotNull())
    return df


def select_output_columns(df: DataFrame, provenance: bool = False) -> DataFrame:
    """Select the data columns and, with ``provenance``, the provenance columns without their audit prefix."""
    data_columns = [name for name in df.columns if not name.startswith(AUDIT_PREFIX)]
    if not provenance:
        return df.select(*map(quoted, data_columns))
    if conflicts := set(ATTEMPT_COLUMNS) & {name.lower() for name in data_columns}:
        raise ValueError(
            f"The written columns {sorted(conflicts)} clash with the provenance columns"
        )
    return df.select(
        *map(quoted, data_columns),
        *[F.col(AUDIT_PREFIX + name).alias(name) for name in ATTEMPT_COLUMNS],
    )


def _drop_superseded_rows(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows for which ``updates_df`` has a later row with the same key.

    As in ``lookup``, joining on the key's hash lets Spark split a skewed partition. Here the key and hash are
    expressions in the join condition rather than columns, so neither adds to the shuffle size of ``df``.
    """
    join_key = null_safe_key(keys)
    update_order = F.col(_UPDATED)
    latest_df = updates_df.groupBy(join_key.alias(_KEY)).agg(
        F.max(_ORDER).alias(_UPDATED)
    )
    joined_df = df.join(
        latest_df,
        (F.xxhash64(join_key) == F.xxhash64(_KEY)) & (join_key == F.col(_KEY)),
        "left",
    )
    return joined_df.filter(
        update_order.isNull() | (F.col(_ORDER) >= update_order)
    ).drop(_KEY, _UPDATED)


def _build_group_filter(groups_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    join_key = null_safe_key(groups_df.columns).alias(_KEY)
    prefilter = narrowed(groups_df, groups_df.columns)
    keys_df = groups_df.select(join_key).distinct()
    return lambda df: lookup(
        df.filter(prefilter).select("*", join_key), keys_df, [_KEY], "left_semi"
    ).drop(_KEY)


def _get_receipt_paths(ledger: Ledger, commit: dict, field: str) -> list[str]:
    return [
        f"{ledger.folder.uri}/{receipt[field]}"
        for receipt in commit["receipts"]
        if field in receipt
    ]


def _get_nonempty_dir_paths(ledger: Ledger, directory: str) -> list[str]:
    return (
        [f"{ledger.folder.uri}/{directory}"] if ledger.folder.names(directory) else []
    )


def _read_json_metadata(
    spark: SparkSession, ledger: Ledger, directory: str, schema: str
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json(_get_nonempty_dir_paths(ledger, directory))


def _scan_files(
    spark: SparkSession, file_format: str, schema_json: str, paths: list[str]
) -> DataFrame:
    if file_format == "text":
        return spark.read.text(paths, lineSep="\n").toDF("line_text")
    data_schema = StructType.fromJson(json.loads(schema_json))
    return spark.read.schema(
        StructType(data_schema.fields + AUDIT_SCHEMA.fields)
    ).parquet(*paths)
