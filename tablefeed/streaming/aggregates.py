"""Stateful aggregations over a streaming log. They use no watermarks, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.functions.times import HOUR_US, micros_between, period_start
from tablefeed.tables import KEY_COLUMNS, build_payload_aggregates

FEED_HOUR_KEYS = ["feed_id", "hour_start"]


def is_late() -> Column:
    """Return whether a row was appended more than an hour after its event_time, or null if event_time is null."""
    return micros_between("event_time", "appended_at") > HOUR_US


def get_latest_per_key(records_df: DataFrame) -> DataFrame:
    """Return the latest record per feed and non-null key, for update mode.

    Ties are broken by highest partition, then highest offset.
    """
    latest_record = F.max(
        F.struct("appended_at", "source_partition", "row_offset", "string_value")
    )
    return (
        records_df.filter(F.col("record_key").isNotNull())
        .groupBy(*KEY_COLUMNS)
        .agg(latest_record.alias("newest"))
        .select(
            *KEY_COLUMNS,
            "newest.source_partition",
            "newest.row_offset",
            "newest.appended_at",
            "newest.string_value",
        )
    )


def aggregate_hourly_volume(records_df: DataFrame) -> DataFrame:
    """Count rows, payload bytes and late rows per feed and UTC hour of event_time, for update mode."""
    return (
        records_df.filter(F.col("event_time").isNotNull())
        .groupBy("feed_id", period_start("event_time", HOUR_US).alias("hour_start"))
        .agg(*build_payload_aggregates(), F.count_if(is_late()).alias("late_rows"))
    )
