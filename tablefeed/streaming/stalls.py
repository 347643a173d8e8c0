"""Detect stalled partitions in a streamed log, with exact results regardless of arrival order.

The state stores each partition's active intervals, which are sequences of records with no stall between them.
A continuously active partition therefore needs only one interval. Each batch is pre-aggregated into intervals
before the shuffle, and 32 consecutive feeds share a state store entry and a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablefeed.functions.times import HOUR_US
from tablefeed.sinks.reading import read_committed
from tablefeed.sinks.writing import write_stream_audited
from tablefeed.streaming.runs import bigint_schema, load_state_matrix
from tablefeed.tables import PARTITION_COLUMNS

# Each state entry holds the active intervals of 32 consecutive feeds.
FEED_BITS = 5
ACTIVE_INTERVAL_COLUMNS = [
    *PARTITION_COLUMNS,
    "first_at",
    "first_offset",
    "last_at",
    "last_offset",
]
STALL_COLUMNS = [
    *PARTITION_COLUMNS,
    "stalled_at",
    "last_offset",
    "resumed_at",
    "next_offset",
]
# Column slices of an interval matrix: the partition key, and the timestamp and offset of the first and last record.
OWNER = slice(0, 2)
FIRST = slice(2, 4)
LAST = slice(4, 6)


def start_stall_monitor(
    records: DataFrame, folder: str, max_idle_us: int = HOUR_US, **trigger
) -> StreamingQuery:
    """Start a query that records in ``<folder>/stalls`` when a partition had no appends for over ``max_idle_us``.

    A late record can shorten, split or remove a stall. Each epoch rewrites the stalls of the partitions it updated.
    """

    def preaggregate_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feed_ids, partitions, *time_and_offset = (
                column.to_numpy() for column in batch.columns
            )
            intervals = merge_active_intervals(
                np.column_stack(
                    [feed_ids, partitions, *time_and_offset, *time_and_offset]
                ),
                max_idle_us,
            )
            yield pa.record_batch(list(intervals.T), names=ACTIVE_INTERVAL_COLUMNS)

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        intervals = load_state_matrix(state, len(ACTIVE_INTERVAL_COLUMNS))
        updated_feeds = set()
        for batch in batches:
            new_intervals = np.column_stack(
                [batch[name].to_numpy() for name in ACTIVE_INTERVAL_COLUMNS]
            )
            intervals = merge_active_intervals(
                np.vstack([intervals, new_intervals]), max_idle_us
            )
            updated_feeds = updated_feeds | set(new_intervals[:, 0])
        state.update((intervals.tobytes(),))
        # No stall precedes a partition's first interval, but its row is emitted to overwrite obsolete stalls.
        intervals = intervals[np.isin(intervals[:, 0], list(updated_feeds))]
        is_stall = np.append(False, intervals[1:, 0] == intervals[:-1, 0])
        stalls = np.column_stack(
            [
                intervals[:, OWNER],
                np.roll(intervals[:, LAST], 1, axis=0),
                intervals[:, FIRST],
                is_stall,
            ]
        )
        yield pd.DataFrame(stalls, columns=[*STALL_COLUMNS, "is_stall"])

    updates_df = (
        records.select(*PARTITION_COLUMNS, F.unix_micros("appended_at"), "row_offset")
        .mapInArrow(preaggregate_intervals, bigint_schema(ACTIVE_INTERVAL_COLUMNS))
        .withColumn("feed_group", F.shiftright("feed_id", FEED_BITS))
        .groupBy("feed_group", "source_partition")
        .applyInPandasWithState(
            update_state,
            bigint_schema([*STALL_COLUMNS, "is_stall"]),
            "spells BINARY",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {name: F.timestamp_micros(name) for name in ("stalled_at", "resumed_at")}
        )
        .withColumn("source_partition", F.col("source_partition").cast("int"))
    )
    paths = f"{folder}/stalls", f"{folder}/checkpoint"
    return write_stream_audited(
        updates_df, *paths, "update", keys=PARTITION_COLUMNS, **trigger
    )


def read_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed stalls, with the timestamp and offset before and after each one."""
    stalls_df = read_committed(spark, f"{folder}/stalls").where(F.col("is_stall") == 1)
    return stalls_df.select(
        *PARTITION_COLUMNS, "stalled_at", "resumed_at", "last_offset", "next_offset"
    )


def merge_active_intervals(intervals: np.ndarray, max_idle_us: int) -> np.ndarray:
    """Merge intervals of the same partition that are at most ``max_idle_us`` apart.

    With starts and ends sorted independently, an idle period can only lie between the nth end and the next start.
    """
    starts, ends = (
        np.hstack([intervals[:, OWNER], intervals[:, side]]) for side in (FIRST, LAST)
    )
    starts, ends = (
        endpoints[np.lexsort(endpoints.T[::-1])] for endpoints in (starts, ends)
    )
    is_boundary = (starts[1:, OWNER] != ends[:-1, OWNER]).any(axis=1) | (
        starts[1:, 2] - ends[:-1, 2] > max_idle_us
    )
    return np.hstack(
        [starts[np.append(True, is_boundary)], ends[np.append(is_boundary, True), 2:]]
    )
