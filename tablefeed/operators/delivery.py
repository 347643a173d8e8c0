"""Reconcile the output of write jobs against their source logs and repair discrepancies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.functions.bitmaps import word_index
from tablefeed.operators.commits import (
    STAGED_VALUE_COLUMNS,
    get_effective_commits,
    get_committed_rows,
)
from tablefeed.operators.offsets import (
    build_rank_index,
    deduplicate_records,
    with_records_above,
)
from tablefeed.plans import join_ranges, lookup, materialize, union_all
from tablefeed.plans.stages import temporary_table
from tablefeed.sinks.writing import write_audited
from tablefeed.tables import ATTEMPT_COLUMNS, PARTITION_COLUMNS, RECORD_ID_COLUMNS


def delivered_rows(
    jobs: DataFrame, commit_log: DataFrame, staged_rows: DataFrame
) -> DataFrame:
    """Return the rows accepted by each job's effective commits, with the job's feed_id.

    Jobs in complete mode are excluded because they rewrite their output by design.
    """
    audited_jobs = jobs.filter(~F.lower("write_mode").eqNullSafe("complete")).select(
        "job_id", "feed_id"
    )
    return get_committed_rows(
        lookup(get_effective_commits(commit_log), audited_jobs, ["job_id"]), staged_rows
    ).select(*staged_rows.columns, "feed_id")


def audit_delivery(
    jobs: DataFrame, commit_log: DataFrame, staged_rows: DataFrame, records: DataFrame
) -> DataFrame:
    """Count each job's delivered and duplicate rows, and its lost, altered and unknown records.

    A record is lost if it lies between the lowest and highest offset that the job delivered in its
    partition but was not delivered. Records in that range are counted from the ranks of its endpoints,
    which avoids joining every job of a high-volume feed to the entire feed.
    """
    delivered = materialize(
        _aggregate_by_position(
            delivered_rows(jobs, commit_log, staged_rows), F.col("string_value")
        )
    )
    # Prefilter to offset buckets with a delivered row, so only their payloads are shuffled by record ID.
    offset_bucket = word_index("row_offset").alias("word")
    delivered_buckets = delivered.select(*PARTITION_COLUMNS, offset_bucket).distinct()
    candidates = lookup(
        records.select("*", offset_bucket),
        delivered_buckets,
        delivered_buckets.columns,
        "left_semi",
    )
    source_value = F.col("string_value")
    partition_stats = materialize(
        lookup(
            delivered,
            deduplicate_records(candidates, "string_value"),
            RECORD_ID_COLUMNS,
            "left",
        )
        .groupBy("job_id", *PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("positions"),
            F.count(source_value).alias("known"),
            F.count_if(
                (F.col("lowest") != source_value) | (F.col("highest") != source_value)
            ).alias("altered"),
            (F.min("row_offset") - 1).alias("before"),
            F.max("row_offset").alias("last"),
        )
    )
    endpoints = partition_stats.select(
        "job_id",
        *PARTITION_COLUMNS,
        F.stack(F.lit(2), "before", F.lit(1), "last", F.lit(-1)).alias(
            "row_offset", "sign"
        ),
    )
    expected_counts = (
        with_records_above(endpoints, build_rank_index(records, endpoints))
        .groupBy("job_id")
        .agg(F.sum(F.col("sign") * F.col("records_above")).alias("spanned"))
    )
    sums = [
        F.sum(name).alias(name) for name in ("rows", "positions", "known", "altered")
    ]
    return (
        partition_stats.groupBy("job_id")
        .agg(*sums)
        .join(expected_counts, "job_id")
        .select(
            "job_id",
            F.col("rows").alias("delivered_rows"),
            (F.col("rows") - F.col("positions")).alias("duplicate_rows"),
            (F.col("spanned") - F.col("known")).alias("lost_records"),
            F.col("altered").alias("altered_records"),
            (F.col("positions") - F.col("known")).alias("unknown_records"),
        )
    )


def repair_delivery(
    jobs: DataFrame,
    commit_log: DataFrame,
    staged_rows: DataFrame,
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
) -> None:
    """Write each job's expected output to ``output_path``: the deduplicated records in its delivered offset ranges.

    repair_kind indicates whether a record was restored, corrected, deduplicated or kept. Delivered rows
    with no source record are written to ``quarantine_path``, including duplicates.

    The ranges are derived from each attempt's min and max offsets. Delivered rows are then compared with
    the expected records in a single shuffle that produces both outputs.
    """
    offset = F.col("row_offset")
    payload = F.struct("record_key", "string_value")
    attempt_bounds = staged_rows.groupBy(*ATTEMPT_COLUMNS, "source_partition").agg(
        F.min(offset).alias("low"), F.max(offset).alias("high")
    )
    offset_ranges = (
        delivered_rows(jobs, commit_log, attempt_bounds)
        .groupBy("job_id", *PARTITION_COLUMNS)
        .agg((F.min("low") - 1).alias("range_start"), F.max("high").alias("range_end"))
    )
    expected = join_ranges(
        offset_ranges,
        records.select(*RECORD_ID_COLUMNS, "record_key", "string_value"),
        PARTITION_COLUMNS,
    )
    delivered = delivered_rows(jobs, commit_log, staged_rows)
    is_expected = F.col("is_due")
    inputs = {
        True: expected.select(
            "job_id", *RECORD_ID_COLUMNS, "record_key", "string_value"
        ),
        False: delivered,
    }
    combined = union_all(
        df.withColumn("is_due", F.lit(flag)) for flag, df in inputs.items()
    )

    # Keep adjacent offsets in the same shuffle partition so they compress well regardless of the task count.
    shuffle_keys = ["job_id", *PARTITION_COLUMNS, word_index(offset)]
    record_window = Window.partitionBy(*shuffle_keys, offset)
    delivered_payload = F.when(~is_expected, payload)
    delivered_count = F.count_if(~is_expected).over(record_window)
    repair_kind = (
        F.when(delivered_count == 0, "restored")
        .when(
            (F.min(delivered_payload).over(record_window) != payload)
            | (F.max(delivered_payload).over(record_window) != payload),
            "corrected",
        )
        .when(delivered_count > 1, "deduplicated")
        .otherwise("kept")
    )
    audit_columns = {
        "delivered_count": delivered_count,
        "repair_kind": repair_kind,
        "has_record": F.bool_or(is_expected).over(record_window),
    }
    classified = (
        combined.repartition(*shuffle_keys)
        .withColumns(audit_columns)
        .filter(is_expected | ~F.col("has_record"))
    )
    with temporary_table(classified) as materialized:
        repaired = materialized.filter(is_expected).select(
            "job_id", *STAGED_VALUE_COLUMNS, "delivered_count", "repair_kind"
        )
        write_audited(repaired, output_path)
        write_audited(
            materialized.filter(~is_expected).select(*delivered.columns),
            quarantine_path,
        )


def _aggregate_by_position(delivered: DataFrame, payload: Column) -> DataFrame:
    """Return the row count and min and max payload per job and record ID. Min equals max if all payloads match."""
    return delivered.groupBy("job_id", *RECORD_ID_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min(payload).alias("lowest"),
        F.max(payload).alias("highest"),
    )
