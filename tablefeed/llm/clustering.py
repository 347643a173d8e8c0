"""K-means over integer vectors, with the same result on any cluster and in any row order.

A round is one pass over the vectors, which are never shuffled. Tasks find each vector's centroid by the
threshold algorithm of ``centroid_lists`` and hand in one sum per centroid, however large its cluster is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.arrays import byte_buffers
from tablefeed.llm.centroid_lists import CentroidLists
from tablefeed.llm.stages import stage

_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


def quantize_to_grid(vector: Column, scale: int) -> Column:
    """Turn each component x into the integer floor(scale * x), or into null if it is not finite."""

    def floor(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * scale)
        )

    return F.transform(vector, floor)


def cluster_vectors(
    vectors: DataFrame, width: int, clusters: int, rounds: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster the rows of ``vectors``, which has the column vec_id and an embedding of ``width`` integers.

    Returns the members (vec_id, cluster and squared distance) and the clusters (cluster, centroid, size,
    cluster_inertia, which sums the members' distances, and inertia, which sums those of all).

    The centroids start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, so there are fewer
    than ``clusters`` if there are fewer vectors. Each of ``rounds`` moves a centroid to its vectors' mean,
    rounded down, or leaves it if it has none. A vector between two centroids goes to the lower number.

    Vectors that are null, hold a null or have another length are left out. Repeated rows each count, and a
    row without an id is the last choice for a start. Components so large that a distance could pass 64 bits
    are refused. Other columns are ignored, and without usable vectors both results are empty.
    """
    if min(width, clusters) < 1 or rounds < 0:
        raise ValueError(
            f"Cannot make {clusters} clusters of width {width} in {rounds} rounds"
        )
    points = stage(_pack_vectors(vectors, width))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = points.orderBy(draw.asc_nulls_last(), "point").take(clusters)
    centroids = np.frombuffer(b"".join(row.point for row in starts), "<i8").reshape(
        -1, width
    )
    for _ in range(rounds if starts else 0):
        centroids = _update_centroids(points, centroids)

    members = stage(_assign_clusters(points, centroids))
    named = vectors.sparkSession.createDataFrame(
        pa.table(
            [pa.array(range(len(centroids)), pa.int32()), _to_list_array(centroids)],
            names=["cluster", "centroid"],
        )
    )
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("cluster_inertia")
    )
    inertia = members.agg(F.sum("distance")).scalar()
    return members, named.join(totals, "cluster", "left").fillna(0).withColumn(
        "inertia", inertia
    )


def _pack_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """The usable vectors as the bytes of their components, which later passes read without any conversion."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_whole = (
                batch["embedding"]
                .flatten()
                .is_valid()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
            )
            whole = batch.filter(is_whole.all(axis=1))
            content = pa.py_buffer(
                whole["embedding"].flatten().to_numpy().astype("<i8")
            )
            points = pa.Array.from_buffers(
                pa.binary(8 * width), len(whole), [None, content]
            )
            yield pa.record_batch(
                {"vec_id": whole["vec_id"], "point": points.cast(pa.binary())}
            )

    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return rows.filter(F.size("embedding") == width).mapInArrow(
        pack, "vec_id long, point binary"
    )


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round. Only the centroids' totals reach the application."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _to_matrix(batch["point"], centroids.shape[1])
            numbers, _ = lists.nearest(vectors)
            np.add.at(sums, numbers, vectors)
            sizes += np.bincount(numbers, minlength=len(sizes))
        used = np.flatnonzero(sizes)
        yield pa.record_batch(
            {"cluster": used, "size": sizes[used], "sums": _to_list_array(sums[used])}
        )

    totals = (
        points.select("point")
        .mapInArrow(add_up, "cluster long, size long, sums array<long>")
        .select("cluster", "size", F.posexplode("sums").alias("dimension", "sum"))
        .groupBy("cluster", "dimension")
        .agg(F.sum("sum"), F.sum("size"))
    )
    number, dimension, sums, sizes = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    moved = centroids.copy()
    moved[number, dimension] = sums // sizes
    return moved


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            numbers, distances = lists.nearest(
                _to_matrix(batch["point"], centroids.shape[1])
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "cluster": numbers, "distance": distances}
            )

    return points.mapInArrow(assign, _ASSIGNMENT_SCHEMA)


def _to_matrix(points: pa.Array, width: int) -> np.ndarray:
    return byte_buffers(points)[0].view("<i8").reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix), pa.list_(pa.int64()))
