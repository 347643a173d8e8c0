"""Exact top-k inner product search over ball trees of bounded size.

Vectors are hash-partitioned into shards and queries into blocks, so a task holds one of each at a time. Each tree is
written once to the shared folder and memory-mapped by tasks, so only hits are shuffled. A task searches a group of
shards for one query block, carrying the kth-best scores from shard to shard. Shards are searched in waves of
increasing size, and each wave uses the kth-best scores from earlier waves as pruning thresholds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefeed.llm.arrays import deserialize_arrays, serialize_arrays
from tablefeed.llm.ball_tree import NO_ID, BallTree, TopKResults
from tablefeed.llm.stages import stage
from tablefeed.plans.stages import temporary_folder
from tablefeed.session import task_count
from tablefeed.sinks.storage import Folder

SHARD_VALUES = 2**20
BLOCK_VALUES = 2**18
WAVE_GROWTH = 16
# Maximum shards searched per task, which bounds the work lost when an executor fails.
RUN_SHARDS = 512
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), leaving null and non-finite components unchanged."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(vector, quantize_component)


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as query_id, rank (1-based), vec_id and score.

    Both inputs have the columns vec_id and embedding. Scores are doubles, so they are exact for integer
    components while the sum of absolute products stays below 2**53. Ties go to the smaller vec_id.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Short vectors are zero-padded.
    If either input is empty, so is the result. A shard holds about ``shard_values`` components and a
    block about ``block_values``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    vectors = stage(_clean_vectors(vectors))
    queries = stage(_clean_vectors(queries))
    (vector_count, vector_width), (query_count, query_width) = _count_and_width(
        vectors
    ), _count_and_width(queries)
    width = max(vector_width, query_width, 1)
    shard_count = max(1, -(-vector_count * width // shard_values))
    block_count = max(1, -(-query_count * max(width, k) // block_values))

    def build_tree(rows: pa.Table) -> dict[str, np.ndarray]:
        return vars(
            BallTree.build(
                rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], width)
            )
        )

    def build_block(rows: pa.Table) -> dict[str, np.ndarray]:
        thresholds = rows["floor"].fill_null(-np.inf).to_numpy()
        return {
            "ids": rows["vec_id"].to_numpy(),
            "points": _to_matrix(rows["embedding"], width),
            "floors": thresholds,
        }

    spark = vectors.sparkSession
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k = spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double"
    )
    first = 0
    with temporary_folder(spark, "ball-trees") as folder:
        trees = _write_shards(
            vectors, "shard", shard_count, build_tree, f"{folder}/trees"
        )
        while first < shard_count:
            last, query_folder = (
                min(shard_count - 1, first * WAVE_GROWTH),
                f"{folder}/queries-{first}",
            )
            thresholds = (
                top_k.filter(F.col("rank") == k)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            query_blocks = _write_shards(
                queries.join(thresholds, "vec_id", "left"),
                "block",
                block_count,
                build_block,
                query_folder,
            )
            group_count = max(
                -(-(last - first + 1) // RUN_SHARDS),
                min(last - first + 1, -(-task_count(spark) // block_count)),
            )
            tasks = _build_search_tasks(
                trees.filter(F.col("shard").between(first, last)),
                group_count,
                query_blocks,
                block_count,
            )
            hits = _search(tasks, f"{folder}/trees", query_folder, k, exclude_own_id)
            ranked = hits.unionByName(top_k.drop("rank")).withColumn(
                "rank", F.row_number().over(rank_window)
            )
            top_k, first = (
                stage(ranked.filter(F.col("rank") <= k).select(*top_k.columns)),
                last + 1,
            )
    return top_k


def _write_shards(
    vectors: DataFrame,
    shard_column: str,
    count: int,
    to_arrays: Callable[[pa.Table], dict[str, np.ndarray]],
    folder: str,
) -> DataFrame:
    """Hash-partition ``vectors`` into ``count`` shards, write each non-empty shard's arrays, and return their ids."""

    def write_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        Folder(folder).publish(
            _file_name(key[0].as_py()), serialize_arrays(to_arrays(rows))
        )
        return pa.table({shard_column: [key[0].as_py()]})

    return stage(
        vectors.withColumn(shard_column, _hash_partition("vec_id", count))
        .groupBy(shard_column)
        .applyInArrow(write_shard, f"{shard_column} long")
    )


def _build_search_tasks(
    trees: DataFrame, group_count: int, query_blocks: DataFrame, block_count: int
) -> DataFrame:
    """Create one partition per query block and shard group, with a single row holding only their ids."""
    shard_groups = trees.groupBy((F.col("shard") % group_count).alias("run")).agg(
        F.collect_list("shard").alias("shards")
    )
    tasks = query_blocks.withColumn("run", _explode_range(0, group_count - 1)).join(
        shard_groups, "run"
    )
    return tasks.repartitionById(
        group_count * block_count,
        (F.col("run") * block_count + F.col("block")).cast("int"),
    )


def _search(
    tasks: DataFrame, tree_folder: str, query_folder: str, k: int, exclude_own_id: bool
) -> DataFrame:
    """Return each query's top ``k`` hits per shard group, excluding those below its score threshold."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = Folder(tree_folder)
        blocks = Folder(query_folder)
        for task in (task for batch in batches for task in batch.to_pylist()):
            queries = deserialize_arrays(blocks.map(_file_name(task["block"])))
            top_k = TopKResults.above(queries["floors"], k)
            for shard in task["shards"]:
                tree = BallTree(**deserialize_arrays(trees.map(_file_name(shard))))
                tree.search(
                    queries["points"], queries["ids"] if exclude_own_id else None, top_k
                )
            is_hit = top_k.ids != NO_ID
            hits = [
                queries["ids"][is_hit.nonzero()[0]],
                top_k.ids[is_hit],
                top_k.scores[is_hit],
            ]
            yield pa.record_batch(hits, schema=HITS_SCHEMA)

    return tasks.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )


def _file_name(partition_id: int) -> str:
    return f"{partition_id:08d}.arrow"


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _count_and_width(vectors: DataFrame) -> tuple[int, int]:
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 0


def _hash_partition(id_column: str, count: int) -> Column:
    """Partition by id rather than by content, so that duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64(id_column), F.lit(count))


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
