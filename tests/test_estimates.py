"""Tests that compare sketches with exact results and evaluate models on held-out task attempts."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefeed.operators import forecasts, jobs, sketches
from tablefeed.tables import ATTEMPT_COLUMNS, load
from tests.support import at, data_dir, table


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write one feed large enough to sketch, with offsets beyond double precision, and small edge-case feeds."""
    row_id = F.col("id")
    repeated_key = (
        F.when(row_id % 400 == 0, "")
        .when(row_id % 1_300 == 1, "rare")
        .when(row_id % 3 == 0, "hot")
    )
    large_feed_df = spark.range(0, 120_000, 1, 6).select(
        F.lit(1).alias("feed_id"),
        (2**60 + row_id * row_id % 40_009).alias("row_offset"),
        repeated_key.otherwise(row_id.cast("string")),
        F.timestamp_micros(row_id * 7_919 % 100_003 * (row_id % 11)),
        F.timestamp_micros(F.lit(50_000)),
    )
    edge_cases = [
        (2, 5, None, at(0), None),
        (3, -1, "", at(0), at(1)),
        (3, -1, "", at(0), at(1)),
        (3, 7, " ", at(2), at(1)),
    ]
    schema = "feed_id BIGINT, row_offset BIGINT, record_key STRING, appended_at TIMESTAMP, event_time TIMESTAMP"
    folder = str(tmp_path_factory.mktemp("sketched"))
    spark.createDataFrame(edge_cases, schema).union(large_feed_df).write.parquet(
        f"{folder}/feed_records.parquet"
    )
    return folder


@pytest.fixture
def log(spark, tables):
    return load(spark, tables, "feed_records")


def collect_values_by_feed(log_df, value_col):
    values_by_feed = defaultdict(list)
    for feed_id, value in (
        log_df.select("feed_id", value_col).where(value_col.isNotNull()).collect()
    ):
        values_by_feed[feed_id].append(value)
    return {feed_id: sorted(values) for feed_id, values in values_by_feed.items()}


def is_within_rank_tolerance(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    margin = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(sorted_values) <= max_rank + margin
    )


def test_distinct_key_count_includes_empty_string_and_excludes_null(spark, tables, log):
    estimates = {
        row.feed_id: row.key_count
        for row in jobs.approx_distinct_keys(spark, tables).collect()
    }
    exact_count = len(set(collect_values_by_feed(log, F.col("record_key"))[1]))
    assert estimates == {1: pytest.approx(exact_count, rel=0.05), 2: 0, 3: 2}


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tables, log):
    delays = collect_values_by_feed(
        log, F.unix_micros("appended_at") - F.unix_micros("event_time")
    )
    rows = jobs.approx_delay_quantiles(spark, tables).collect()
    assert sorted(row.feed_id for row in rows) == sorted(delays)
    for row in rows:
        assert (row.row_count, row.max_us) == (
            len(delays[row.feed_id]),
            delays[row.feed_id][-1],
        )
        for value, quantile in (
            (row.p50_us, 0.5),
            (row.p95_us, 0.95),
            (row.p99_us, 0.99),
        ):
            assert is_within_rank_tolerance(value, delays[row.feed_id], quantile, 0.005)


def test_hot_keys_include_all_above_threshold_and_exclude_rare_keys(
    spark, tables, log, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sketches.find_hot_keys(log.where("record_key IS NULL")).isEmpty()
    counts = Counter(
        key
        for keys in collect_values_by_feed(log, F.col("record_key")).values()
        for key in keys
    )
    rows = jobs.approx_hot_keys(spark, tables).collect()
    assert {row.record_key for row in rows} == {"hot", ""}
    for row in rows:
        assert row.total_rows == counts.total()
        assert (
            abs(row.estimated_rows - counts[row.record_key]) <= 0.001 * row.total_rows
        )


def test_offset_splits_cover_each_feed_contiguously_with_exact_row_counts(
    spark, tables, log
):
    rows = jobs.approx_offset_splits(spark, tables).orderBy("split_no").collect()
    for feed_id, offsets in collect_values_by_feed(log, F.col("row_offset")).items():
        splits = [row for row in rows if row.feed_id == feed_id]
        assert [row.range_start for row in splits] == [offsets[0] - 1] + [
            row.range_end for row in splits[:-1]
        ]
        assert (len(splits), splits[-1].range_end) == (8, offsets[-1])
        for row in splits:
            assert is_within_rank_tolerance(
                row.range_end, offsets, row.split_no / 8, 0.01
            )
            assert row.row_count == bisect_right(offsets, row.range_end) - bisect_right(
                offsets, row.range_start
            )


def generate_synthetic_attempts(spark, folder):
    """Write task attempts on hosts of varying speed and reliability, with duplicates, lost tasks and null inputs."""
    rng, rows = random.Random(3), []
    for epoch_id in range(4000):
        host = rng.randrange(12)
        size = int(2 ** rng.uniform(0, 9)) - 1
        started_at = jobs.TRAINING_CUTOFF + timedelta(minutes=epoch_id - 2500)
        ended_at = started_at + timedelta(
            milliseconds=(80 + 20 * size) * (1 + host / 3) * rng.uniform(0.8, 1.25)
        )
        failed = rng.random() < (0.4 if host % 4 == 0 else 0.04)
        end_state = (
            rng.choice([(ended_at, "aborted"), (None, None)])
            if failed
            else (ended_at, "committed")
        )
        host_name, input_bytes = (
            (f"host {host}", 40 * size) if epoch_id % 50 else (None, None)
        )
        rows.append(
            (
                "job",
                epoch_id,
                0,
                0,
                host_name,
                size,
                input_bytes,
                started_at,
                *end_state,
            )
        )
    table(spark, "task_attempts", rows + rows[::7]).write.parquet(
        f"{folder}/task_attempts.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module", params=["made up", "sample"])
def history(request, spark, tmp_path_factory):
    """Return the directory containing task_attempts and the deduplicated attempts with their durations."""
    is_sample = request.param == "sample"
    folder = (
        data_dir("sf0.1")
        if is_sample
        else generate_synthetic_attempts(spark, tmp_path_factory.mktemp("attempts"))
    )
    duration_ms = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000
    return folder, load(spark, folder, "task_attempts").distinct().withColumn(
        "ms", duration_ms
    )


def test_duration_model_error_is_at_most_half_of_median_baseline(spark, history):
    folder, attempts_df = history
    committed_df = attempts_df.where("outcome = 'committed' AND ms > 0")
    median = (
        committed_df.where(F.col("started_at") < jobs.TRAINING_CUTOFF)
        .agg(F.median("ms"))
        .first()[0]
    )
    scored_df = jobs.task_duration_model(spark, folder)
    assert (
        scored_df.count()
        == attempts_df.where(F.col("started_at") >= jobs.TRAINING_CUTOFF).count()
    )
    errors = [
        F.avg(F.abs(F.log(prediction / F.col("ms"))))
        for prediction in (F.col("predicted_ms"), F.lit(median))
    ]
    model_error, baseline_error = (
        scored_df.join(committed_df, ATTEMPT_COLUMNS).agg(*errors).first()
    )
    assert model_error <= baseline_error / 2


def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, history):
    folder, attempts_df = history
    scored_pdf = (
        jobs.task_abort_model(spark, folder)
        .join(attempts_df, ATTEMPT_COLUMNS)
        .toPandas()
    )
    failed = (scored_pdf.outcome != "committed").to_numpy()
    ranks = scored_pdf.fail_probability.rank().to_numpy()
    roc_auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / np.count_nonzero(
        ~failed
    )
    assert roc_auc >= 0.68
    assert scored_pdf.fail_probability.mean() == pytest.approx(failed.mean(), abs=0.03)


@pytest.mark.parametrize(
    "outcomes", [[], ["committed"], [None, "aborted"], ["committed", "aborted"]]
)
def test_models_handle_small_or_single_class_training_sets(spark, outcomes):
    train_rows = [
        ("job", n, 0, 0, "host", 10**n, None, at(0), at(1), outcome)
        for n, outcome in enumerate(outcomes)
    ]
    test_rows = [
        ("job", 0, 0, 0, None, -1, None, at(0), None, None),
        ("job", 1, 9, 99, "unseen", 2**62, 2**62, at(0), None, None),
    ]
    train_df = table(spark, "task_attempts", train_rows)
    test_df = table(spark, "task_attempts", test_rows * 2)
    durations = forecasts.predict_duration(
        forecasts.fit_duration(train_df), test_df
    ).collect()
    probabilities = forecasts.predict_failure(
        forecasts.fit_failure(train_df), test_df
    ).collect()
    assert [0 < row.predicted_ms < math.inf for row in durations] == [True, True]
    assert [0 <= row.fail_probability <= 1 for row in probabilities] == [True, True]
