"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Identical vectors are deduplicated into one node. Each node is resident in one index cell and probes the nearest
others. A task compares a cell's resident nodes with each other and with the nodes probing it. It emits only each
node's link count and one edge to its component, so large groups of near-duplicates are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.arrays import lengths_to_offsets, runs, slices
from tablefeed.llm.components import connected_components
from tablefeed.llm.multi_index import CHUNK_ROWS, MultiIndex, normalize
from tablefeed.llm.stages import stage
from tablefeed.plans import lookup

CELL_ROWS = 256
BLOCK_ROWS = 4096
SAMPLE_BASE, SAMPLE_PER_WORD = 2048, 16
MAX_PAIRS_PER_BATCH = 2**20

_CELL_KEY = ["space", "cell"]
_TILE_KEY = [*_CELL_KEY, "low_block", "high_block"]
_DIGEST_COLUMNS = ["digest", "check"]


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    target_recall: float = 0.99,
    max_sample: int = 2**16,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity >= ``threshold`` and label the connected components.

    ``vectors`` has the columns vec_id and embedding. Returns each row's vec_id, its ``n_links`` to other rows,
    ``component_id`` (the smallest id in its component), and ``kept``, which marks the component's representative.
    Only vectors with the same length and the same non-null ``within`` value are compared; None compares across labels.

    There are no false positives. Pairs exactly at the threshold are found with probability ``target_recall``,
    and more similar pairs more often. Every vector is indexed, but the codebooks are trained on at most ``max_sample``.
    A cell with more than ``block_rows`` members is split into blocks and compared exhaustively across multiple tasks.

    A row is kept with no links if its id or vector is null, the vector is empty or zero, or an element is
    null or non-finite. Duplicate rows link to each other, and rows with the same id belong to the same
    component. Other columns are ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            f"threshold and target_recall must lie in (0, 1], got {threshold} and {target_recall}"
        )
    rows = _with_space_and_digest(vectors, within)
    valid_rows = rows.filter(F.col("digest").isNotNull())
    index = _fit_index(rows, threshold, target_recall, max_sample)
    deduplicated = valid_rows.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        *[F.any_value(name).alias(name) for name in ("space", "embedding")],
    )
    nodes = stage(_with_cells(deduplicated, index))
    matches = stage(_verify_candidates(_assign_tiles(nodes, block_rows), threshold))

    roots = connected_components(
        matches.select(F.col("node").alias("left"), F.col("root").alias("right"))
    )
    exact_links = nodes.filter(F.col("copies") > 1).select(
        *_DIGEST_COLUMNS, "node", (F.col("copies") - 1).alias("links")
    )
    link_counts = (
        matches.drop("root")
        .unionByName(exact_links)
        .groupBy(*_DIGEST_COLUMNS, "node")
        .agg(F.sum("links").alias("links"))
    )
    component = F.coalesce("root", "node", "vec_id")
    return lookup(
        rows.select("vec_id", *_DIGEST_COLUMNS),
        link_counts.join(roots, "node", "left"),
        _DIGEST_COLUMNS,
        "left",
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_space_and_digest(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add the blocking key ``space`` and, for valid rows, a 128-bit hash that identifies exact duplicates."""
    label = F.col(within).cast("string") if within else F.lit("")
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    rows = vectors.select(F.col("vec_id").cast("long"), label.alias("label"), embedding)
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # For an absent value, array_contains returns null if and only if the array has a null element.
    has_no_nulls = F.array_contains(
        "embedding", F.lit(math.inf).cast("float")
    ).isNotNull()
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
    )
    digests = {
        name: F.when(
            is_valid & (max_abs < math.inf),
            F.xxhash64(F.lit(name), "label", "embedding"),
        )
        for name in _DIGEST_COLUMNS
    }
    return rows.withColumns(
        {
            "space": F.concat(F.size("embedding").cast("string"), F.lit(":"), "label"),
            **digests,
        }
    )


def _fit_index(
    rows: DataFrame, threshold: float, target_recall: float, max_sample: int
) -> MultiIndex:
    """Size the index for the largest label and fit it on hash-sampled distinct vectors of the most common length."""
    label_counts = rows.filter(F.col("label").isNotNull()).groupBy("label").count()
    total_rows, max_label_rows = (
        label_counts.agg(F.sum("count"), F.max("count")).fillna(1).first()
    )
    num_codewords = min(
        math.isqrt(max_label_rows // CELL_ROWS) + 2,
        max(1, max_sample // SAMPLE_PER_WORD),
    )
    sample_size = min(SAMPLE_BASE + SAMPLE_PER_WORD * num_codewords, max_sample)
    candidates = rows.filter(
        F.col("digest") / 2.0**64 + 0.5 <= 2 * sample_size / total_rows
    ).dropDuplicates(["digest"])
    sample = (
        candidates.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    unit_vectors = max(
        (group for _, group in _group_by_dimension(sample)), key=len, default=np.eye(2)
    )
    return MultiIndex.fit(unit_vectors, num_codewords, threshold, target_recall)


def _with_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add ``cells``, which lists each node's assigned cell followed by the cells it probes."""
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(vars(index))

    @F.arrow_udf("array<long>")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_index = MultiIndex(**broadcast_index.value)
        for chunk in (
            batch[part]
            for batch in batches
            for part in slices(np.ones(len(batch), int), CHUNK_ROWS)
        ):
            row_ids, cells = [], []
            for rows, unit_vectors in _group_by_dimension(chunk):
                probe_rows, probe_cells = local_index.visits(unit_vectors)
                row_ids.append(rows[probe_rows])
                cells.append(probe_cells)
            flat_row_ids = np.concatenate(row_ids)
            offsets = lengths_to_offsets(np.bincount(flat_row_ids)).astype(np.int32)
            yield pa.ListArray.from_arrays(
                offsets, np.concatenate(cells)[np.argsort(flat_row_ids, kind="stable")]
            )

    return nodes.withColumn("cells", assign_cells("embedding"))


def _assign_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Hash cell members into bounded-size blocks and replicate each to every tile (block pair) containing its block."""
    members = nodes.select("*", F.posexplode("cells").alias("visit", "cell"))
    block_counts = members.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized = stage(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod("check", num_blocks)
    other_block = F.col("other")
    paired = lookup(members, oversized, _CELL_KEY, "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return paired.select(
        *_CELL_KEY,
        F.least(own_block, other_block).alias("low_block"),
        F.greatest(own_block, other_block).alias("high_block"),
        (own_block > other_block).alias("is_high"),
        (F.col("visit") == 0).alias("is_resident"),
        *_DIGEST_COLUMNS,
        "node",
        "copies",
        "embedding",
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Per tile, return each matched node's link count (counting duplicates) and the smallest node connected to it."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _rebatch_by_tile(batches):
            link_counts = np.zeros(len(table), np.int64)
            roots = np.arange(len(table))
            for start, end in zip(starts, [*starts[1:], len(table)]):
                if end - start > 1:
                    link_counts[start:end], tile_roots = _link_tile(
                        table[start:end], threshold
                    )
                    roots[start:end] = start + tile_roots
            result = table.select([*_DIGEST_COLUMNS, "node"]).append_column(
                "root", table["node"].take(roots)
            )
            yield from result.append_column("links", pa.array(link_counts)).filter(
                link_counts > 0
            ).to_batches()

    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    return sorted_tiles.mapInArrow(
        verify_partition, "digest long, check long, node long, root long, links long"
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input on tile boundaries, yielding each table with the start offsets of its tiles."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        starts, _ = runs(*[table[name].to_numpy() for name in _TILE_KEY])
        yield table[: starts[-1]], starts[:-1]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), np.zeros(1, int)


def _link_tile(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count and the smallest row index in its component.

    Pairs of non-resident rows are skipped; they are compared in another cell, if at all.
    """
    unit_vectors = normalize(
        pc.list_flatten(tile["embedding"]).to_numpy().reshape(len(tile), -1)
    )
    is_high, is_resident, copies = (
        tile[name].to_numpy() for name in ("is_high", "is_resident", "copies")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    is_same_block = tile["low_block"][0] == tile["high_block"][0]
    side_masks = (is_resident, ~is_high) if is_same_block else (~is_high, is_high)
    query_rows, target_rows = map(np.flatnonzero, side_masks)
    targets = unit_vectors[target_rows].T
    for part in slices(np.full(len(query_rows), len(target_rows)), MAX_PAIRS_PER_BATCH):
        rows, columns = np.nonzero(
            unit_vectors[query_rows[part]] @ targets >= threshold
        )
        left = query_rows[part][rows]
        right = target_rows[columns]
        pair_mask = (
            (left < right) | ~is_resident[right]
            if is_same_block
            else is_resident[left] | is_resident[right]
        )
        left, right = left[pair_mask], right[pair_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _merge_components(roots, left, right)
    return link_counts, roots


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by the edges. ``roots`` maps each row to the smallest row index in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, normalize(
            vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)
        )
