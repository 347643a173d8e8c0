"""Offset operations on partitioned logs: range reads, high-water marks and gap detection.

A record is identified by feed_id, source_partition and row_offset, and may have been delivered more than
once. Ranges are (start, end].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.functions.bitmaps import (
    bit_mask,
    lower_bits_mask,
    count_bits_after,
    explode_set_bits,
    highest_bit,
    word_index,
    word_start_offset,
)
from tablefeed.functions.times import epoch_day
from tablefeed.operators.file_index import Log, as_log
from tablefeed.plans import expand, lookup, with_preceding
from tablefeed.sources.options import DEFAULTS
from tablefeed.tables import PARTITION_COLUMNS, RECORD_ID_COLUMNS

DEFAULT_STEP = DEFAULTS["rowsperpartition"]
MAX_OFFSET = 2**63 - 1


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate records, keeping their IDs and ``columns``. Duplicates are identical, so most are dropped before the shuffle."""
    return records.select(*RECORD_ID_COLUMNS, *columns).distinct()


def build_offset_bitmaps(
    records: DataFrame, *group_keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate offsets into bitmaps (columns word and bits), grouped by partition and any ``group_keys``."""
    offset = F.col("row_offset")
    return records.groupBy(
        *PARTITION_COLUMNS, *group_keys, word_index(offset).alias("word")
    ).agg(
        F.bit_or(bit_mask(offset)).alias("bits"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )


def with_start_offset(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the start_offset of each row's feed, defaulting to 0 for undeclared feeds."""
    return lookup(
        df, feeds.select("feed_id", "start_offset"), ["feed_id"], "left"
    ).fillna({"start_offset": 0})


def explode_partitions(df: DataFrame) -> DataFrame:
    """Explode each row into one row per source_partition, from 1 to its partition_count."""
    exploded = expand(df, F.col("partition_count"), "source_partition")
    return exploded.withColumn(
        "source_partition", (F.col("source_partition") + 1).cast("int")
    )


def read_offset_range(records: DataFrame, start: int, end: int) -> DataFrame:
    """Return the rows in (start, end] from every partition. The filter is pushed down to the scan."""
    return records.filter((F.col("row_offset") > start) & (F.col("row_offset") <= end))


def get_requested_ranges(requests: DataFrame) -> DataFrame:
    """Return the non-empty ranges of replay requests. Start defaults to 0, and end to start + ``DEFAULT_STEP``."""
    start = F.coalesce("start_offset", F.lit(0))
    end = F.coalesce(
        "end_offset", F.try_add(start, F.lit(DEFAULT_STEP)), F.lit(MAX_OFFSET)
    )
    bounds = start.alias("range_start"), end.alias("range_end")
    return requests.filter(start < end).select("replay_id", "feed_id", *bounds)


def replay_ranges(requests: DataFrame, records: Log) -> DataFrame:
    """Return the records in each replay request's range, from all partitions of its feed."""
    replayed_records = as_log(records).read_ranges(
        get_requested_ranges(requests), ["feed_id"], "record_key", "string_value"
    )
    return replayed_records.select(
        "replay_id",
        "source_partition",
        "row_offset",
        "feed_id",
        "record_key",
        "string_value",
    )


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge each feed's overlapping or adjacent requests into a minimal set of ranges."""
    start = F.col("range_start")
    ranges_by_start = (
        get_requested_ranges(requests)
        .groupBy("feed_id", "range_start")
        .agg(F.max("range_end").alias("range_end"), F.count("*").alias("request_count"))
    )
    with_max_end = with_preceding(
        ranges_by_start, ["feed_id"], start, {"reach": (F.max, F.col("range_end"))}
    )
    group_start = F.when(F.col("reach").isNull() | (start > F.col("reach")), start)
    grouped = with_preceding(
        with_max_end, ["feed_id"], start, {"opened": (F.max, group_start)}
    )
    return grouped.groupBy(
        "feed_id", F.coalesce(group_start, "opened").alias("range_start")
    ).agg(
        F.max("range_end").alias("range_end"),
        F.sum("request_count").alias("request_count"),
    )


def last_offsets(records: DataFrame, output_column: str = "high_offset") -> DataFrame:
    """Return the highest offset of each non-empty partition as ``output_column``."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        F.max("row_offset").alias(output_column)
    )


def compute_high_water_marks(records: DataFrame) -> DataFrame:
    """Return each partition's low and high offsets, the high offset's append time, and record and duplicate counts."""
    bitmaps = build_offset_bitmaps(
        records,
        low=F.min("row_offset"),
        high=F.max("row_offset"),
        high_at=F.max_by("appended_at", "row_offset"),
        rows=F.count("*"),
    )
    record_count = F.sum(F.bit_count("bits"))
    return bitmaps.groupBy(*PARTITION_COLUMNS).agg(
        F.min("low").alias("low_offset"),
        F.max("high").alias("high_offset"),
        F.max_by("high_at", "high").alias("high_appended_at"),
        record_count.alias("record_count"),
        (F.sum("rows") - record_count).alias("copy_count"),
    )


def build_offset_vectors(feeds: DataFrame, records: DataFrame) -> DataFrame:
    """Serialize each declared feed's end offsets as a JSON offset vector in checkpoint format.

    A partition's end offset is the greater of its highest offset and the feed's start_offset.
    """
    declared_partitions = explode_partitions(
        feeds.select("feed_id", "partition_count")
    ).select(*PARTITION_COLUMNS)
    record_ids = records.select(*RECORD_ID_COLUMNS)
    partition_offsets = (
        last_offsets(
            record_ids.unionByName(declared_partitions, allowMissingColumns=True)
        )
        .groupBy("feed_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_partition", "high_offset"))
            ).alias("members")
        )
    )
    vector = F.transform(
        F.coalesce("members", F.array()),
        lambda entry: F.struct(
            entry["source_partition"].alias("partition"),
            F.greatest(entry["high_offset"], "start_offset").alias("offset"),
        ),
    )
    return feeds.join(partition_offsets, "feed_id", "left").select(
        "feed_id",
        F.to_json(F.struct(vector.alias("partitionOffsets"))).alias("offset_json"),
        F.size(vector).alias("member_count"),
    )


def find_missing_ranges(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges between its feed's start offset and its highest offset.

    Every gap ends just before a run of consecutive offsets, so only run starts are checked and the cost
    is independent of gap length. No leading gap is reported for undeclared feeds.
    """
    bits = F.col("bits")
    position = F.col("position")
    base_offset = word_start_offset("word")
    bitmaps = with_preceding(
        build_offset_bitmaps(records),
        PARTITION_COLUMNS,
        F.col("word"),
        {"earlier": (F.max, base_offset + highest_bit(bits))},
    )
    run_start_bits = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    runs = explode_set_bits(bitmaps, run_start_bits).select(
        *PARTITION_COLUMNS,
        F.coalesce(
            base_offset + highest_bit(bits.bitwiseAND(lower_bits_mask(position))),
            "earlier",
        ).alias("previous"),
        (base_offset + position).alias("run_start"),
    )
    previous_offset = F.greatest("previous", "start_offset")
    run_start = F.col("run_start")
    return (
        lookup(runs, feeds.select("feed_id", "start_offset"), ["feed_id"], "left")
        .filter(F.try_add(previous_offset, F.lit(1)) < run_start)
        .select(
            *PARTITION_COLUMNS,
            (previous_offset + 1).alias("first_missing"),
            (run_start - 1).alias("last_missing"),
            (run_start - 1 - previous_offset).alias("missing_count"),
        )
    )


def build_date_index(records: DataFrame) -> DataFrame:
    """For each partition and UTC day, return the start offset that replays all records from that day onward.

    The window runs over one row per day, so it stays small regardless of the partition's record count.
    """
    day = F.col("day")
    daily_stats = (
        build_offset_bitmaps(
            records, epoch_day("appended_at").alias("day"), low=F.min("row_offset")
        )
        .groupBy(*PARTITION_COLUMNS, "day")
        .agg(F.min("low").alias("low"), F.sum(F.bit_count("bits")).alias("records"))
    )
    day_desc_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(day.desc())
    indexed = daily_stats.withColumns(
        {
            "start_offset": F.min("low").over(day_desc_window) - 1,
            "first_day": F.coalesce(F.lead(day).over(day_desc_window) + 1, day),
        }
    )
    return indexed.withColumn(
        "served_day", F.explode(F.sequence("first_day", day))
    ).select(
        *PARTITION_COLUMNS,
        F.date_from_unix_date("served_day").alias("replay_date"),
        "start_offset",
        F.when(F.col("served_day") == day, F.col("records"))
        .otherwise(0)
        .alias("record_count"),
    )


def build_rank_index(records: DataFrame, probes: DataFrame) -> DataFrame:
    """Build an offset bitmap index in which later_records holds the record count of all subsequent words.

    The index includes a bitmap word, possibly empty, for each probe's partition and row_offset.
    """
    offset = F.col("row_offset")
    bitmaps = (
        records.select(*RECORD_ID_COLUMNS, bit_mask(offset).alias("bits"))
        .unionByName(probes.select(*RECORD_ID_COLUMNS, F.lit(0).alias("bits")))
        .groupBy(*PARTITION_COLUMNS, word_index(offset).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
    )
    suffix_aggs = {"later_records": (F.sum, F.bit_count("bits").cast("long"))}
    return with_preceding(
        bitmaps, PARTITION_COLUMNS, F.bitwise_not("word"), suffix_aggs
    ).fillna({"later_records": 0})


def with_records_above(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Add records_above, the partition's record count after row_offset, to the probes used to build the rank index."""
    joined = lookup(
        probes.withColumn("word", word_index("row_offset")),
        index,
        [*PARTITION_COLUMNS, "word"],
    )
    return joined.select(
        *probes.columns,
        _count_records_above(F.col("row_offset")).alias("records_above"),
    )


def with_offset_at_rank(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Add the row_offset of the record at each probe's rank (records_above). Inverse of ``with_records_above``.

    A bitmap word covers at most 64 consecutive ranks, so it maps to at most two join buckets.
    """
    min_rank = F.col("later_records")
    target_rank = F.col("records_above")
    max_rank = min_rank + F.bit_count("bits") - 1
    bitmaps = index.filter(F.col("bits") != 0).withColumn(
        "bucket", F.explode(F.sequence(word_index(min_rank), word_index(max_rank)))
    )
    joined = lookup(
        probes.withColumn("bucket", word_index(target_rank)),
        bitmaps,
        [*PARTITION_COLUMNS, "bucket"],
    )
    offset = word_start_offset("word") + F.col("position")
    return (
        explode_set_bits(
            joined.filter(target_rank.between(min_rank, max_rank)), F.col("bits")
        )
        .filter(_count_records_above(offset) == target_rank)
        .select(*probes.columns, offset.alias("row_offset"))
    )


def _count_records_above(offset: Column) -> Column:
    return F.col("later_records") + count_bits_after(
        F.col("word"), F.col("bits"), offset
    )
