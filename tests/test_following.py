"""Following an audited folder, against a list of rows that is changed by hand."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablefeed import (
    Summaries,
    compact,
    read_changes,
    read_committed,
    read_epochs,
    write_audited,
)
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.streaming import following
from tablefeed.streaming.control import drain
from tests.support import to_multiset, column


def write(spark, path, mode, rows, **options):
    write_audited(
        spark.createDataFrame(rows, "key STRING, shop STRING, amount INT").coalesce(1),
        path,
        mode,
        **options,
    )


def start_view(spark, folder):
    return following.start_view(
        spark, f"{folder}/table", folder, ["shop"], {"amount": F.col("amount")}
    )


def compute_expected_totals(rows: list[tuple]) -> Counter:
    amounts_by_shop = {
        shop: [amount or 0 for _, row_shop, amount in rows if row_shop == shop]
        for _, shop, _ in rows
    }
    return Counter(
        (shop, len(amounts), sum(amounts)) for shop, amounts in amounts_by_shop.items()
    )


def test_follow_folder_skips_aborts_and_compactions_and_fails_on_overwrite(
    spark, folder
):
    replica_path = f"{folder}-copy"

    def replicate():
        def write_batch(batch_df, job_id, epoch_id):
            write_audited(
                batch_df, replica_path, "append", job_id=job_id, epoch_id=epoch_id
            )

        query = following.follow_folder(
            spark, folder, f"{folder}-checkpoint", write_batch
        )
        drain(query)
        return query.id

    write_audited(spark.range(2), folder, "overwrite")
    replicate()
    with planned_failure():
        write_audited(
            spark.range(9), folder, "append", sink=register_faulty_sink(spark, Fault())
        )
    compact(spark, folder)
    write_audited(spark.range(2, 4), folder, "append")
    assert column(read_epochs(spark, replica_path, replicate(), 1), "id") == [2, 3]
    assert column(read_committed(spark, replica_path), "id") == [0, 1, 2, 3]
    write_audited(spark.range(1), folder, "overwrite")
    with pytest.raises(StreamingQueryException, match="were replaced"):
        replicate()


def test_changes_are_applied_exactly_once_after_crash_before_view_upsert(spark, folder):
    write(spark, f"{folder}/table", "append", [("a", "x", 1), ("b", "y", 2)])
    write(spark, f"{folder}/table", "complete", [])
    original_upsert = following.upsert_epoch

    def fail_on_second_epoch(*args):
        if args[-1] == 1:
            raise InterruptedError
        original_upsert(*args)

    with mock.patch.object(
        following, "upsert_epoch", fail_on_second_epoch
    ), pytest.raises(StreamingQueryException):
        drain(start_view(spark, folder))
    assert to_multiset(following.read_view(spark, folder)) == {
        ("x", 1, 1): 1,
        ("y", 1, 2): 1,
    }
    drain(start_view(spark, folder))
    history_df = (
        following.read_view_history(spark, folder).filter("shop = 'y'").drop("shop")
    )
    assert to_multiset(history_df) == {(1, 0, 1, 2, 0): 1, (0, 1, 0, 0, 1): 1}
    assert following.read_view(spark, folder).isEmpty()


def test_upsert_keyed_on_new_column_retracts_rows_missing_that_column(spark, folder):
    write_audited(spark.sql("SELECT 1 AS old"), folder)
    write_audited(
        spark.sql("SELECT 2 AS old, NULL::INT AS new"), folder, "update", keys=["new"]
    )
    assert to_multiset(read_changes(spark, folder, 1)) == {
        ("addition", 1, 2, None): 1,
        ("retraction", 1, 1, None): 1,
    }
    assert to_multiset(read_committed(spark, folder)) == {(2, None): 1}


def test_upsert_retractions_prune_files_by_key(spark, folder):
    summaries = Summaries(key_filter=["id"])
    write_audited(spark.range(800).repartition(8), folder, summaries=summaries)
    write_audited(
        spark.range(400, 401, 1, 1), folder, "update", keys=["id"], summaries=summaries
    )
    changes_df = read_changes(spark, folder, 1)
    assert (
        to_multiset(changes_df) == {("addition", 1, 400): 1, ("retraction", 1, 400): 1}
        and len(changes_df.inputFiles()) == 2
    )
