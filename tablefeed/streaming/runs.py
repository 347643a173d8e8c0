"""Streaming state that stores received offsets as contiguous runs, so it scales with gaps rather than row count.

A partition without gaps needs one run per segment of about a million offsets, regardless of how many rows or
duplicates it received, and duplicates are detected no matter how late they arrive. Each entry in Spark's state
store holds a tile: one segment of one partition number across 256 consecutive feeds. This spreads a large
partition over many bounded entries and tasks, while small feeds share a Python call, whose overhead equals
that of thousands of rows. Within a tile, a record's position is packed into one integer, the ``place`` column.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablefeed.functions.text import LOSSLESS_JSON_OPTIONS
from tablefeed.functions.times import DAY_US
from tablefeed.plans import lookup
from tablefeed.sinks.reading import read_committed
from tablefeed.sinks.writing import write_stream_audited
from tablefeed.tables import PARTITION_COLUMNS, RECORD_ID_COLUMNS

SEGMENT_BITS, FEED_BITS = 20, 8
# A worker keeps the rows it has read for a tile in memory, so rows with payloads use smaller segments.
PAYLOAD_SEGMENT_BITS = 16
# A padding bit above the offset prevents the runs of adjacent feeds from being merged.
STRIDE_BITS = SEGMENT_BITS + 1
PLACE_BITS = STRIDE_BITS + FEED_BITS
TILE_KEYS = ["feed_group", "source_partition", "segment"]
SEGMENT_KEYS = [*PARTITION_COLUMNS, "segment"]
# Column indices of a run matrix: first and last position, received row count, and earliest timestamp.
FIRST, LAST, ROWS, SINCE = range(4)
RUN_COLUMNS = ["first", "last", "rows", "since"]
# Spark's watermark is in milliseconds. Passing it microseconds instead makes it exact from 1970 until 2262.
MAX_CLOCK_VALUE = (2**63 - 1) // 1000

_OUTPUT_COLUMNS = [
    *SEGMENT_KEYS,
    "first_offset",
    "last_offset",
    "copy_count",
    "missing_before",
    "gap_since",
    "is_overdue",
]


def deduplicate_stream(records: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each record, in append mode. Records are never dropped for being late.

    Segments span 65,536 offsets, which caps the distinct records that a large partition sends to a single call.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(RECORD_ID_COLUMNS).to_pandas().duplicated().to_numpy()
            )

    def emit_new_records(
        tile_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        runs = load_state_matrix(state, 2)
        for batch in batches:
            positions, row_indices = np.unique(
                batch["place"].to_numpy(), return_index=True
            )
            is_new = np.searchsorted(
                runs[:, FIRST], positions, "right"
            ) == np.searchsorted(runs[:, LAST], positions)
            runs = merge_runs(
                np.vstack([runs, np.column_stack([positions, positions])])
            )
            yield pd.DataFrame({"row": batch["row"].to_numpy()[row_indices[is_new]]})
        state.update((runs.tobytes(),))

    # Deduplicate each batch before the shuffle. Rows go through pandas as JSON to avoid type coercion.
    row_json = F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS).alias("row")
    serialized_df = records.mapInArrow(deduplicate_batches, records.schema).select(
        *_tile_columns(PAYLOAD_SEGMENT_BITS), row_json
    )
    deduplicated_df = _group_by_tile(serialized_df).applyInPandasWithState(
        emit_new_records,
        "row STRING",
        "runs BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    parsed_row = F.from_json(
        "row", records.schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    return deduplicated_df.select(parsed_row.alias("row")).select("row.*")


def track_runs(records: DataFrame, patience_us: int | None = DAY_US) -> DataFrame:
    """Emit all runs of each segment with new rows or a newly overdue gap, in update mode keyed by ``SEGMENT_KEYS``.

    Each run has first_offset, last_offset, copy_count and missing_before, the number of offsets missing since
    the previous run, or null. gap_since is the earliest appended_at in this run or any later one, which is when
    the log first moved past the gap. is_overdue is set once any record is appended more than ``patience_us``
    after that; an event-time timeout ensures this even if the partition receives no more rows. These values are
    per segment, and ``merge_segment_runs`` extends them to whole partitions. If ``patience_us`` is None,
    timestamps are ignored, appended_at is not required, and the stream has no watermark or timeouts.
    """
    has_timeout = patience_us is not None

    def preaggregate_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Reduce each batch to its runs before the shuffle, and add a clock row that only advances the watermark."""
        for batch in batches:
            *tile_columns, positions, appended_us = (
                column.to_numpy() for column in batch.columns
            )
            tiles, tile_indices = _factorize_rows(tile_columns)
            packed_keys = (tile_indices << PLACE_BITS) + positions
            runs = merge_runs(
                np.column_stack(
                    [packed_keys, packed_keys, np.ones_like(packed_keys), appended_us]
                )
            )
            rows = np.hstack(
                [
                    tiles[runs[:, FIRST] >> PLACE_BITS],
                    runs[:, :ROWS] % (1 << PLACE_BITS),
                    runs[:, ROWS:],
                ]
            )
            run_batch = pa.record_batch(list(rows.T), names=[*TILE_KEYS, *RUN_COLUMNS])
            yield run_batch.append_column("clock", pa.nulls(len(rows), pa.int64()))
            if has_timeout:
                yield run_batch[:1].append_column(
                    "clock", appended_us.max(keepdims=True).clip(0, MAX_CLOCK_VALUE)
                )

    def update_state(
        tile_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        runs = load_state_matrix(state, len(RUN_COLUMNS))
        is_updated = np.zeros(1 << FEED_BITS, bool)
        for batch in () if state.hasTimedOut else batches:
            new_runs = np.column_stack([batch[name].to_numpy() for name in RUN_COLUMNS])
            is_updated[new_runs[:, FIRST] >> STRIDE_BITS] = True
            runs = merge_runs(np.vstack([runs, new_runs]))
        prev_watermark = state.get[1] if state.exists else 0
        watermark = state.getCurrentWatermarkMs() if has_timeout else 0
        feed_indices = runs[:, FIRST] >> STRIDE_BITS
        gap_since = _suffix_min_by_group(feed_indices, runs[:, SINCE])
        deadline = gap_since + (patience_us or 0)
        is_updated[
            feed_indices[(prev_watermark <= deadline) & (deadline < watermark)]
        ] = True
        state.update((runs.tobytes(), watermark))
        if has_timeout and (deadline >= watermark).any():
            state.setTimeoutTimestamp(
                max(1, int(deadline[deadline >= watermark].min()))
            )
        yield pd.DataFrame(
            _build_run_report(tile_key, runs, gap_since, deadline < watermark)[
                is_updated[feed_indices]
            ],
            columns=_OUTPUT_COLUMNS,
        )

    timestamp_us = (
        F.unix_micros("appended_at") if has_timeout else F.lit(0).cast("long")
    )
    preaggregated_df = records.select(*_tile_columns(), timestamp_us).mapInArrow(
        preaggregate_runs, bigint_schema([*TILE_KEYS, *RUN_COLUMNS, "clock"])
    )
    runs_df = preaggregated_df.drop("clock")
    timeout_conf = GroupStateTimeout.NoTimeout
    if has_timeout:
        # Spark drops rows older than the watermark, so runs have a null event time and only clock rows advance it.
        watermarked_df = preaggregated_df.withColumn(
            "clock", F.timestamp_millis("clock")
        ).withWatermark("clock", "0 seconds")
        runs_df = watermarked_df.where(F.col("clock").isNull())
        timeout_conf = GroupStateTimeout.EventTimeTimeout
    updates_df = _group_by_tile(runs_df).applyInPandasWithState(
        update_state,
        bigint_schema(_OUTPUT_COLUMNS),
        "runs BINARY, clock BIGINT",
        "update",
        timeout_conf,
    )
    return updates_df.withColumns(
        {
            "source_partition": F.col("source_partition").cast("int"),
            "missing_before": F.nullif("missing_before", F.lit(0)),
            "gap_since": F.timestamp_micros("gap_since"),
            "is_overdue": F.col("is_overdue").cast("boolean"),
        }
    )


def start_gap_monitor(
    records: DataFrame, folder: str, patience_us: int = DAY_US, **trigger
) -> StreamingQuery:
    """Start a query that maintains each partition's offset runs in ``<folder>/runs`` and flags overdue gaps."""
    updates_df = track_runs(records, patience_us)
    return write_stream_audited(
        updates_df,
        f"{folder}/runs",
        f"{folder}/checkpoint",
        "update",
        keys=SEGMENT_KEYS,
        **trigger,
    )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the maximal contiguous runs committed by a gap monitor, each with its preceding gap."""
    return merge_segment_runs(read_committed(spark, f"{folder}/runs"))


def merge_segment_runs(runs_df: DataFrame) -> DataFrame:
    """Merge runs across segment boundaries, and update each gap's age and overdue flag from all later segments.

    A partition's first run has no gap: missing_before is 0, gap_since is null and is_overdue is false. The
    windows have one row per segment, so they stay small even for very large partitions.
    """
    first_offset = F.col("first_offset")
    min_offset = F.col("low")
    prev_max_offset = F.col("below")
    asc_window, desc_window = (
        Window.partitionBy(*PARTITION_COLUMNS).orderBy(order("segment"))
        for order in (F.asc, F.desc)
    )
    preceding_window, following_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    is_contiguous = (prev_max_offset + 1).eqNullSafe(min_offset)
    segments_df = (
        runs_df.groupBy(*SEGMENT_KEYS)
        .agg(
            F.min(first_offset).alias("low"),
            F.max(first_offset).alias("opened"),
            F.max("last_offset").alias("high"),
            F.min(F.struct("gap_since", "is_overdue")).alias("oldest"),
        )
        .withColumn("below", F.lag("high").over(asc_window))
        .select(
            *SEGMENT_KEYS,
            min_offset,
            prev_max_offset,
            F.max(
                F.when(~is_contiguous | (F.col("opened") > min_offset), F.col("opened"))
            )
            .over(preceding_window)
            .alias("opened"),
            F.min("oldest").over(following_window).alias("oldest"),
        )
    )
    oldest = F.min(F.least(F.struct("gap_since", "is_overdue"), "oldest"))
    has_gap = F.col("missing") > 0
    return (
        lookup(runs_df, segments_df, SEGMENT_KEYS)
        .groupBy(
            *PARTITION_COLUMNS,
            F.when((first_offset == min_offset) & is_contiguous, F.col("opened"))
            .otherwise(first_offset)
            .alias("first_offset"),
        )
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum("copy_count").alias("copy_count"),
            F.max(
                F.coalesce("missing_before", min_offset - prev_max_offset - 1, F.lit(0))
            ).alias("missing"),
            oldest.alias("oldest"),
        )
        .select(
            *PARTITION_COLUMNS,
            first_offset,
            "last_offset",
            "copy_count",
            F.col("missing").alias("missing_before"),
            F.when(has_gap, F.col("oldest.gap_since")).alias("gap_since"),
            (has_gap & F.col("oldest.is_overdue")).alias("is_overdue"),
        )
    )


def merge_runs(runs: np.ndarray) -> np.ndarray:
    """Sort runs and merge overlapping or adjacent ones. The ``ROWS`` and ``SINCE`` columns are optional."""
    runs = runs[np.argsort(runs[:, FIRST], kind="stable")]
    start_indices = np.flatnonzero(
        np.append(True, runs[1:, FIRST] > np.maximum.accumulate(runs[:-1, LAST]) + 1)
    )
    reducers = np.minimum, np.maximum, np.add, np.minimum
    return np.column_stack(
        [
            reducer.reduceat(column, start_indices)
            for reducer, column in zip(reducers, runs.T)
        ]
    )


def load_state_matrix(state: GroupState, num_columns: int) -> np.ndarray:
    """Deserialize the first field of ``state`` as an int64 matrix, which is empty if no state exists yet."""
    return np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, num_columns
    )


def bigint_schema(names: list[str]) -> str:
    return ", ".join(f"{name} BIGINT" for name in names)


def _tile_columns(segment_bits: int = SEGMENT_BITS) -> list[Column]:
    """Build the ``TILE_KEYS`` columns and the record's packed position within its tile."""
    feed_id = F.col("feed_id").cast("long")
    offset = F.col("row_offset").cast("long")
    position = F.shiftleft(
        F.pmod(feed_id, F.lit(1 << FEED_BITS)), STRIDE_BITS
    ) + F.pmod(offset, F.lit(1 << segment_bits))
    tile_key = (
        F.shiftright(feed_id, FEED_BITS),
        F.col("source_partition").cast("long"),
        F.shiftright(offset, segment_bits),
    )
    return [
        *(value.alias(name) for name, value in zip(TILE_KEYS, tile_key)),
        position.alias("place"),
    ]


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by ``TILE_KEYS`` encoded as one JSON array, since Spark converts each column to pandas on every call."""
    return (
        df.withColumn("tile", F.to_json(F.array(*TILE_KEYS)))
        .drop(*TILE_KEYS)
        .groupBy("tile")
    )


def _factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows formed by ``columns``, and each input row's index into them."""
    order = np.lexsort(columns)
    rows = np.column_stack(columns)[order]
    codes = np.empty_like(order)
    is_first = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))
    codes[order] = np.cumsum(is_first) - 1
    return rows[is_first], codes


def _suffix_min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of each value and all later values in its group. ``groups`` must be sorted ascending."""
    distinct, ranks = np.unique(values, return_inverse=True)
    return distinct[
        np.minimum.accumulate((groups * len(distinct) + ranks)[::-1])[::-1]
        % len(distinct)
    ]


def _build_run_report(
    tile_key: tuple, runs: np.ndarray, gap_since: np.ndarray, is_overdue: np.ndarray
) -> np.ndarray:
    feed_group, partition, segment = json.loads(tile_key[0])
    feed_indices = runs[:, FIRST] >> STRIDE_BITS
    offsets = (segment << SEGMENT_BITS) + runs[:, :ROWS] % (1 << STRIDE_BITS)
    duplicate_counts = runs[:, ROWS] - (runs[:, LAST] - runs[:, FIRST] + 1)
    missing_before = np.append(
        0,
        (runs[1:, FIRST] - runs[:-1, LAST] - 1)
        * (feed_indices[1:] == feed_indices[:-1]),
    )
    key_columns = (feed_group << FEED_BITS) + feed_indices, np.full(
        (len(runs), 2), (partition, segment)
    )
    return np.column_stack(
        [*key_columns, offsets, duplicate_counts, missing_before, gap_since, is_overdue]
    )
