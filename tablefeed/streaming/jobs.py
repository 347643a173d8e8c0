"""Jobs that replay stored tables as streams and return the final contents of their sinks.

Each job takes a SparkSession and the input data directory, and writes under ``spark.checkpoint.dir``.
The underlying streaming operators accept any streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablefeed.functions.times import epoch_day, is_before
from tablefeed.operators.console import match_task_lines
from tablefeed.operators.file_index import IndexedLog
from tablefeed.operators.offsets import DEFAULT_STEP
from tablefeed.plans import union_all
from tablefeed.session import new_scratch_path, qualify
from tablefeed.sinks.drills import Fault, register_faulty_sink, planned_failure
from tablefeed.sinks.formats import AuditTextSink
from tablefeed.sinks.jobs import RECORD_KEY_OPTIONS, MIN_WRITERS
from tablefeed.sinks.reading import read_abort_lines, read_committed, read_receipts
from tablefeed.sinks.storage import is_reachable
from tablefeed.sinks.writing import (
    assign_writers,
    compact,
    write_audited,
    write_epoch,
    write_stream_audited,
    write_stream_text_lines,
)
from tablefeed.streaming import (
    aggregates,
    deadlines,
    following,
    monitors,
    routing,
    stalls,
)
from tablefeed.streaming.control import drain, running
from tablefeed.streaming.cursor import OffsetCursor, proportional_step_limit
from tablefeed.streaming.replay import (
    Replay,
    slice_by_range,
    slice_out_of_order,
    run_replay,
    run_replay_by_trigger,
    replay_table,
)
from tablefeed.streaming.totals import RunningTotals
from tablefeed.tables import (
    EPOCH_COLUMNS,
    EPOCH_BYTES,
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    load,
    load_stream,
    split_by_offset,
    build_payload_aggregates,
    get_task_count,
)

HANDOVER_AT = datetime(2025, 3, 10, tzinfo=timezone.utc)
RESCALED_AT = datetime(2025, 3, 10, tzinfo=timezone.utc)


def stream_sink_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event files directly to the sink and return the committed rows with provenance columns."""
    work_dir = new_scratch_path(spark, "event-stream")
    drain(
        write_stream_audited(
            load_stream(spark, data_dir, "events"),
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
        )
    )
    return read_committed(spark, f"{work_dir}/table", provenance=True)


def stream_table_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed records to the sink across a restart and return the committed rows with provenance columns."""
    replay = replay_table(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "restarted")
    _replay_with_restart(
        replay,
        lambda: write_stream_audited(
            replay.stream, f"{work_dir}/table", f"{work_dir}/checkpoint"
        ),
    )
    return read_committed(spark, f"{work_dir}/table", provenance=True)


def stream_dedup_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed records to the sink across a restart, deduplicating redelivered records."""
    replay = replay_table(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "deduplicated")
    _replay_with_restart(
        replay, lambda: routing.start_deduplication(replay.stream, work_dir)
    )
    return read_committed(spark, f"{work_dir}/table")


def stream_sink_epoch_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one day of records per epoch, inject a crash after the last commit, restart, and return the receipts."""
    records = load(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "daily-epochs")
    row_count = records.count()
    paths = (f"{work_dir}/table", f"{work_dir}/checkpoint")
    if row_count:
        replay = Replay(records, epoch_day("appended_at"))
        stream = assign_writers(
            replay.stream,
            get_task_count(row_count, MIN_WRITERS),
            "feed_id",
            "row_offset",
        )
        faulty_sink = register_faulty_sink(
            spark, Fault(epoch_id=len(replay.slices) - 1, after_commit=True)
        )
        with planned_failure():
            run_replay_by_trigger(
                replay, partial(write_stream_audited, stream, *paths, sink=faulty_sink)
            )
        run_replay_by_trigger(replay, partial(write_stream_audited, stream, *paths))
    receipts = read_receipts(spark, paths[0])
    return receipts.select(
        "epoch_id", "partition_id", "row_count", "write_mode", "decision", "job_id"
    )


def stream_sink_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records as tagged text, inject a writer failure, restart, and return the output plus the abort line."""
    replay = replay_table(
        spark,
        data_dir,
        "feed_records",
        *RECORD_ID_COLUMNS,
        "record_key",
        "string_value",
    )
    num_writers = get_task_count(
        load(spark, data_dir, "feed_records").count(), MIN_WRITERS
    )
    work_dir = new_scratch_path(spark, "lines")
    stream = assign_writers(replay.stream, num_writers, "feed_id", "row_offset")
    paths = f"{work_dir}/table", f"{work_dir}/checkpoint"
    faulty_sink = register_faulty_sink(
        spark, Fault(epoch_id=len(replay.slices) // 2), AuditTextSink
    )
    with planned_failure():
        run_replay(
            [replay], [write_stream_text_lines(stream, *paths, sink=faulty_sink)]
        )
    run_replay([replay], [write_stream_text_lines(stream, *paths)])
    # Keep only the original failure: task retries and cancelled tasks also write abort lines.
    abort_df = match_task_lines(read_abort_lines(spark, paths[0])).filter(
        "partition_id = 0 AND attempt_number = 0"
    )
    bracketed_text = F.concat(F.lit("["), "row_text", F.lit("]")).alias("row_text")
    lines = match_task_lines(read_committed(spark, paths[0])).union(abort_df)
    return lines.select("line_kind", "partition_id", bracketed_text, "line_text")


def stream_sink_output_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events by type in append, complete and update modes. All three results must match."""
    replay = replay_table(spark, data_dir, "events")
    work_dir = new_scratch_path(spark, "output-modes")

    def count_by_type(events: DataFrame) -> DataFrame:
        return events.groupBy("event_type").agg(F.count("*").alias("row_count"))

    def start_query(
        stream: DataFrame, mode: str, keys: Sequence[str] = ()
    ) -> StreamingQuery:
        return write_stream_audited(
            stream,
            f"{work_dir}/{mode}",
            f"{work_dir}/{mode}-checkpoint",
            mode,
            keys=keys,
        )

    counts = count_by_type(replay.stream)
    run_replay(
        [replay],
        [
            start_query(replay.stream, "append"),
            start_query(counts, "complete"),
            start_query(counts, "update", ["event_type"]),
        ],
    )
    results = {
        mode: read_committed(spark, f"{work_dir}/{mode}")
        for mode in ("append", "complete", "update")
    }
    results["append"] = count_by_type(results["append"])
    return union_all(
        df.select(F.lit(mode).alias("write_mode"), "*") for mode, df in results.items()
    )


def stream_sink_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each feed and record key."""
    replay = replay_table(
        spark,
        data_dir,
        "feed_records",
        *RECORD_ID_COLUMNS,
        "appended_at",
        "record_key",
        "string_value",
    )
    return _upsert(
        replay, aggregates.get_latest_per_key(replay.stream), aggregates.KEY_COLUMNS
    )


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly volume per feed, updating past hours as late data arrives."""
    replay = replay_table(
        spark,
        data_dir,
        "feed_records",
        "feed_id",
        "appended_at",
        "event_time",
        "string_value",
    )
    return _upsert(
        replay,
        aggregates.aggregate_hourly_volume(replay.stream),
        aggregates.FEED_HOUR_KEYS,
    )


def stream_contiguous_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the highest offset that is safe to commit per partition as records arrive out of order."""
    replay = replay_table(spark, data_dir, "feed_records", *RECORD_ID_COLUMNS)
    work_dir = new_scratch_path(spark, "marks")
    run_replay(
        [replay],
        [
            monitors.start_contiguous_marks(
                replay.stream, load(spark, data_dir, "feeds"), work_dir
            )
        ],
    )
    return monitors.read_contiguous_marks(spark, work_dir)


def stream_partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track periods when a partition received no records for over an hour."""
    replay = replay_table(
        spark, data_dir, "feed_records", *RECORD_ID_COLUMNS, "appended_at"
    )
    work_dir = new_scratch_path(spark, "stalls")
    run_replay([replay], [stalls.start_stall_monitor(replay.stream, work_dir)])
    return stalls.read_stalls(spark, work_dir)


def stream_stuck_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track epochs that no sink committed within 30 seconds of their start."""
    checkpoint_entries = load_stream(spark, data_dir, "checkpoint_log").select(
        *EPOCH_COLUMNS, "logged_at"
    )
    decisions = load_stream(spark, data_dir, "commit_log").select(
        *EPOCH_COLUMNS, "decision", "decided_at"
    )
    work_dir = new_scratch_path(spark, "stuck-epochs")
    drain(deadlines.start_stuck_epoch_monitor(checkpoint_entries, decisions, work_dir))
    return deadlines.read_stuck_epochs(spark, work_dir)


def batch_to_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical records in one batch, then stream from its high-water marks into the same table."""
    records = load(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "handover")
    paths = f"{work_dir}/table", f"{work_dir}/marks"
    routing.backfill(records, is_before("appended_at", HANDOVER_AT), *paths)
    drain(
        routing.start_handover(
            load_stream(spark, data_dir, "feed_records"),
            *paths,
            f"{work_dir}/checkpoint",
        )
    )
    return read_committed(spark, paths[0]).select(
        *RECORD_ID_COLUMNS, "string_value", "loaded_by"
    )


def stream_tail_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the commit log and publish each committed epoch's rows downstream exactly once."""
    commits = load(spark, data_dir, "commit_log")
    staged = load(spark, data_dir, "staged_rows")
    replay = Replay(commits, slice_by_range(commits, F.col("commit_id")))
    work_dir = new_scratch_path(spark, "tail")
    run_replay_by_trigger(
        replay, partial(routing.start_commit_tail, replay.stream, staged, work_dir)
    )
    return routing.read_releases(spark, work_dir)


def stream_follow_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two streams through an audited folder, the second copying each commit of the first as it appears."""
    replay = replay_table(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "chained")
    upstream_path = f"{work_dir}/upstream"
    downstream_path = f"{work_dir}/downstream"

    def copy_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
        write_epoch(batch_df, downstream_path, job_id, epoch_id)

    upstream_query = write_stream_audited(
        replay.stream, upstream_path, f"{upstream_path}-checkpoint"
    )
    run_replay(
        [replay],
        [
            upstream_query,
            following.follow_folder(
                spark, upstream_path, f"{downstream_path}-checkpoint", copy_batch
            ),
        ],
    )
    return read_committed(spark, downstream_path)


def sink_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed records to a table, compact it into one commit, and return row and byte counts per feed."""
    replay = replay_table(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "compacted")
    run_replay(
        [replay],
        [
            write_stream_audited(
                replay.stream, f"{work_dir}/table", f"{work_dir}/checkpoint"
            )
        ],
    )
    compact(spark, f"{work_dir}/table")
    return (
        read_committed(spark, f"{work_dir}/table")
        .groupBy("feed_id")
        .agg(*build_payload_aggregates())
    )


def stream_two_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route on-time and late records to separate sinks and return row and byte counts per sink and feed.

    A failure is injected between the two sinks' commits, and the query is then restarted.
    """
    replay = replay_table(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "late-split")
    paths = f"{work_dir}/main", f"{work_dir}/late", f"{work_dir}/checkpoint"
    faulty_sink = register_faulty_sink(spark, Fault(epoch_id=len(replay.slices) // 2))
    with planned_failure():
        run_replay(
            [replay],
            [
                routing.start_late_data_routing(
                    replay.stream, *paths, late_sink=faulty_sink
                )
            ],
        )
    run_replay([replay], [routing.start_late_data_routing(replay.stream, *paths)])
    sink_dfs = [
        read_committed(spark, f"{work_dir}/{name}").withColumn("sink_name", F.lit(name))
        for name in ("main", "late")
    ]
    return (
        union_all(sink_dfs)
        .groupBy("sink_name", "feed_id")
        .agg(*build_payload_aggregates())
    )


def feed_stream_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records by offset, a quarter of each partition per trigger, inject a third-epoch failure, and restart.

    Records are read in place unless only Spark can access them, in which case they are first copied to the
    shared scratch directory.
    """
    work_dir = new_scratch_path(spark, "by-offset")
    if not is_reachable(qualify(spark, data_dir)):
        load(spark, data_dir, "feed_records").write.parquet(
            f"{work_dir}/feed_records.parquet"
        )
        data_dir = work_dir
    log = IndexedLog.of_table(spark, data_dir)

    def run_query(sink: str) -> None:
        cursor = OffsetCursor(
            log,
            f"{work_dir}/cursor",
            proportional_step_limit(steps=4, at_least=DEFAULT_STEP),
        )
        if not cursor.steps:
            cursor.deliver()
        run_replay(
            [cursor],
            [cursor.start_copy(f"{work_dir}/table", f"{work_dir}/checkpoint", sink)],
        )

    with planned_failure(required=False):
        run_query(register_faulty_sink(spark, Fault(epoch_id=2)))
    run_query("audit")
    committed_df = read_committed(spark, f"{work_dir}/table", provenance=True)
    return committed_df.select(
        *RECORD_ID_COLUMNS,
        "record_key",
        "string_value",
        "epoch_id",
        "range_start",
        "range_end",
    )


def stream_follow_sink_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail a table across an injected abort, a restart and a compaction, tagging rows with write and run numbers."""
    records = load(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "followed")
    slices = split_by_offset(records, 4)
    upstream_path = f"{work_dir}/upstream"
    downstream_path = f"{work_dir}/downstream"

    def write_upstream(write_no: int, df: DataFrame, sink: str = "audit") -> None:
        write_audited(df, upstream_path, "append", job_id=str(write_no), sink=sink)

    def start_consumer(run_no: int) -> StreamingQuery:
        def copy_batch(batch_df: DataFrame, job_id: str, epoch_id: int) -> None:
            lineage_columns = F.col("job_id").cast("int").alias("write_no"), F.lit(
                run_no
            ).alias("run_no")
            write_epoch(
                batch_df.select(*records.columns, *lineage_columns),
                downstream_path,
                job_id,
                epoch_id,
            )

        return following.follow_folder(
            spark, upstream_path, f"{work_dir}/checkpoint", copy_batch, provenance=True
        )

    write_upstream(1, slices[0])
    with running(start_consumer(1)):
        with planned_failure():
            write_upstream(
                2, slices[1], register_faulty_sink(spark, Fault(before_commit=True))
            )
        write_upstream(3, slices[1])
    write_upstream(4, slices[2])
    compact(spark, upstream_path)
    with running(start_consumer(2)):
        write_upstream(5, slices[3])
    return read_committed(spark, downstream_path)


def sink_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain row and byte counts per feed from a table's change feed, across all write modes and a restart."""
    slices = iter(split_by_offset(load(spark, data_dir, "feed_records"), 5))
    work_dir = new_scratch_path(spark, "changing")
    table_path = f"{work_dir}/table"
    measures = {"value_bytes": F.octet_length("string_value")}

    def commit_slices(*modes: str) -> None:
        for mode in modes:
            write_audited(
                next(slices),
                table_path,
                mode,
                **(RECORD_KEY_OPTIONS if mode == "update" else {}),
            )

    start_view = partial(
        following.start_view, spark, table_path, work_dir, ["feed_id"], measures
    )
    with running(start_view()):
        commit_slices("append", "update")
    commit_slices("complete", "append")
    with running(start_view()):
        commit_slices("update")
    commit_no = (F.col("change_commit") + 1).cast("int").alias("commit_no")
    history = following.read_view_history(spark, work_dir)
    return history.select(
        commit_no, "feed_id", "added_rows", "retracted_rows", "row_count", "value_bytes"
    )


def stream_state_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per partition, migrate state midway to a query with more tasks, and return its state."""
    records = load(spark, data_dir, "feed_records")
    work_dir = new_scratch_path(spark, "rescaled")
    initial_partitions = get_task_count(records.count(), MIN_WRITERS)
    is_before_rescale = is_before("appended_at", RESCALED_AT)
    measures = {
        "row_count": (F.sum, F.lit(1)),
        "value_bytes": (F.sum, F.octet_length("string_value")),
        "high_offset": (F.max, F.col("row_offset")),
    }
    seed_measures = {
        "seeded_rows": (F.sum, F.lit(0)),
        "seeded_offset": (F.max, F.lit(None)),
    }
    initial_totals = RunningTotals(PARTITION_COLUMNS, measures)
    rescaled_totals = RunningTotals(PARTITION_COLUMNS, measures | seed_measures)

    def run_aggregation(
        totals: RunningTotals, df: DataFrame, name: str, num_partitions: int
    ) -> DataFrame:
        replay = Replay(
            df.select(*RECORD_ID_COLUMNS, "string_value"),
            slice_out_of_order(),
            EPOCH_BYTES,
        )
        run_replay(
            [replay],
            [totals.start(replay.stream, f"{work_dir}/{name}", num_partitions)],
        )
        return totals.read_state(spark, f"{work_dir}/{name}")

    state = run_aggregation(
        initial_totals, records.filter(is_before_rescale), "narrow", initial_partitions
    )
    seed_columns = {
        "seeded_rows": F.col("row_count"),
        "seeded_offset": F.col("high_offset"),
    }
    rescaled_totals.seed(f"{work_dir}/wide", state.withColumns(seed_columns))
    return run_aggregation(
        rescaled_totals,
        records.filter(~is_before_rescale),
        "wide",
        2 * initial_partitions + 1,
    )


def _replay_with_restart(
    replay: Replay, start_query: Callable[[], StreamingQuery]
) -> None:
    """Process the first slice, stop the query, and restart it from its checkpoint to process the rest."""
    run_replay([replay], [start_query()], slices=1)
    run_replay([replay], [start_query()])


def _upsert(replay: Replay, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    work_dir = new_scratch_path(changes.sparkSession, "upserted")
    run_replay(
        [replay],
        [
            write_stream_audited(
                changes,
                f"{work_dir}/table",
                f"{work_dir}/checkpoint",
                "update",
                keys=keys,
            )
        ],
    )
    return read_committed(changes.sparkSession, f"{work_dir}/table")
