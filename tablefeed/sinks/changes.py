"""What each commit did to an audited folder, as additions and retractions of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.functions.names import quoted
from tablefeed.plans import union_all
from tablefeed.sinks.key_filters import has_bloom_filters, prune_files_by_keys
from tablefeed.sinks.ledger import COMMITTED, COMPACT, REPLACING_MODES, Ledger
from tablefeed.sinks.reading import (
    merge_commits,
    restrict_to_files,
    open_ledger,
    select_output_columns,
    get_superseding_rows,
    scan_commits,
)

ADDITION, RETRACTION = "addition", "retraction"


def read_changes(spark: SparkSession, path: str, commit_id: int) -> DataFrame:
    """Return the rows that a commit added and removed. ``commit_id`` must not refer to an abort or compaction.

    change_kind is addition or retraction, and change_commit is the commit ID. For an append, only its own files
    are read. An overwrite retracts all existing rows. An update retracts the existing rows that match its keys,
    using Bloom filters to skip files where available.
    """
    ledger = open_ledger(spark, path)
    entries = ledger.entries_in(range(commit_id, commit_id + 1))
    commits = ledger.read(
        entry
        for entry in entries
        if entry.decision == COMMITTED and entry.write_mode != COMPACT
    )
    changes = {ADDITION: scan_commits(spark, ledger, commits)}
    [commit] = commits
    if (commit["keys"] or commit["write_mode"] in REPLACING_MODES) and (
        prior_entries := ledger.live_commits(commit_id)
    ):
        changes[RETRACTION] = _read_removed_rows(
            spark, ledger, ledger.read(prior_entries), commit
        )
    change_commit = F.lit(commit_id).cast("long").alias("change_commit")
    change_dfs = (
        select_output_columns(df).select(
            F.lit(kind).alias("change_kind"), change_commit, "*"
        )
        for kind, df in changes.items()
    )
    return union_all(change_dfs)


def _read_removed_rows(
    spark: SparkSession, ledger: Ledger, prior_commits: list[dict], commit: dict
) -> DataFrame:
    if not commit["keys"]:
        return merge_commits(spark, ledger, prior_commits)
    keys_df = get_superseding_rows(
        scan_commits(spark, ledger, [commit]), commit
    ).select(*map(quoted, commit["keys"]))
    if has_bloom_filters(prior_commits, keys_df.columns):
        prior_commits = prune_files_by_keys(spark, ledger, prior_commits, keys_df)
    # Include the update without its files so it contributes only its schema, as its key columns may be new.
    return merge_commits(
        spark,
        ledger,
        [*prior_commits, {**restrict_to_files(commit, ()), "keys": []}],
        keys_df,
    )
