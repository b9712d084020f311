"""Centroid clustering by Lloyd's rounds, sharded by dimension, in exact whole numbers.

Every vector is cut into column blocks, and each centroid into matching slices.
A round's tasks see one column block and its slices at a time: they find exact
partial squared distances, which are added up per vector to choose the nearest
centroid.  Each column block then moves its own slices to the means of its own
columns.  No task needs whole vectors or whole centroids, however many
dimensions there are.

Vectors travel in small lots, packed as binary matrices.  The column blocks stay
where they are between rounds; only partial distances and cluster numbers are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.vectors import is_usable

#: Vectors in one packed matrix.
LOT = 256
#: Lots whose partial distances one group adds up.
GROUPED_LOTS = 64
#: Scaled components must be smaller, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole numbers, ``floor(scale * x)``."""
    whole = np.floor(scale * vectors.astype(np.float64))
    if whole.size and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST // scale} or more cannot be clustered exactly")
    return whole.astype(np.int64)


def column_blocks(vectors: DataFrame, dims: int, blocks: int, scale: int) -> DataFrame:
    """``lot, block, ids, points``: a row for each lot of vectors and column block; ids come with block 0."""
    kind = vectors.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = TaskContext.get().partitionId() << 32
        for batch in batches:
            whole = scaled(batch.column(1).flatten().to_numpy().reshape(len(batch), dims), scale).astype("<i4")
            for start in range(0, len(batch), LOT):
                ids = batch.column(0).slice(start, LOT)
                parts = np.array_split(whole[start:start + LOT], blocks, axis=1)
                held = pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * blocks, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lot] * blocks), pa.array(range(blocks), pa.int32()), held,
                     pa.array([p.tobytes() for p in parts])], ["lot", "block", "ids", "points"])
                lot += 1

    return vectors.mapInArrow(cut, f"lot long, block int, ids array<{kind}>, points binary")


def partial_distances(points: DataFrame, slices: DataFrame, k: int) -> DataFrame:
    """``lot, part``: squared distances of a lot's vectors to all centroids, within one column block."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for packed, packed_slice in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                centroids = np.frombuffer(packed_slice, "<i8").reshape(k, -1)
                columns = np.frombuffer(packed, "<i4").reshape(-1, centroids.shape[1])
                parts.append(((columns[:, None] - centroids) ** 2).sum(axis=2).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.binary())], ["lot", "part"])

    # The slices are k centroids in all, whatever the number of vectors.
    return points.join(F.broadcast(slices), "block").select("lot", "points", "slice") \
        .mapInArrow(measure, "lot long, part binary")


def nearest(parts: DataFrame, k: int) -> DataFrame:
    """``lot, cluster, distance``: partial distances added up, and the nearest centroid of each vector."""
    def choose(table: pa.Table) -> pa.Table:
        total: dict[int, np.ndarray] = {}
        for lot, part in zip(table["lot"].to_pylist(), table["part"].to_pylist()):
            part = np.frombuffer(part, "<i8").reshape(-1, k)
            total[lot] = total[lot] + part if lot in total else part
        return pa.table({"lot": list(total), "cluster": [t.argmin(axis=1).astype(np.int32) for t in total.values()],
                         "distance": [t.min(axis=1) for t in total.values()]},
                        pa.schema([("lot", pa.int64()), ("cluster", pa.list_(pa.int32())),
                                   ("distance", pa.list_(pa.int64()))]))

    return parts.groupBy(F.floor(F.col("lot") / GROUPED_LOTS).alias("lots")) \
        .applyInArrow(choose, "lot long, cluster array<int>, distance array<long>")


def moved_slices(points: DataFrame, chosen: DataFrame, slices: DataFrame, k: int) -> DataFrame:
    """Each column block's slices at the floored means of their clusters' vectors; empty clusters stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed, clusters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                clusters = clusters.values.to_numpy()
                columns = np.frombuffer(packed, "<i4").reshape(len(clusters), -1)
                counted = np.column_stack([columns, np.ones(len(columns), np.int64)])
                total = sums.setdefault(block, np.zeros((k, counted.shape[1]), np.int64))
                for cluster in range(k):
                    total[cluster] += counted[clusters == cluster].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["block", "sums"])

    def move(before: pa.Table, sums: pa.Table) -> pa.Table:
        centroids = np.frombuffer(before["slice"][0].as_py(), "<i8").reshape(k, -1).copy()
        total = sum(np.frombuffer(s, "<i8").reshape(k, -1) for s in sums["sums"].to_pylist())
        filled = total[:, -1] > 0
        centroids[filled] = total[filled, :-1] // total[filled, -1:]
        return pa.table({"block": before["block"], "slice": [centroids.tobytes()]})

    sums = points.join(chosen.select("lot", "cluster"), "lot").select("block", "points", "cluster") \
        .mapInArrow(add_up, "block int, sums binary")
    return slices.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(move, "block int, slice binary")


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
            blocks: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Clusters of vectors: ``id, cluster, distance`` per vector and ``cluster, centroid`` per centroid.

    Components count as ``floor(scale * x)``; distances are squared, ties go to
    the smaller cluster number.  The first centroids are the ``k`` vectors whose
    ``seed:id`` has the smallest SHA-256.  Each round assigns every vector and
    moves every centroid that has vectors to their floored mean; a last
    assignment follows.  Vectors that are null, have another length than ``dims``
    or hold a null or non-finite component are left out.  Repeated rows count
    one by one, null ids are allowed, and an empty table gives two empty ones.
    With fewer than ``k`` vectors each is a first centroid.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")) \
        .where((F.size("vector") == dims) & is_usable(F.col("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(draw, "vector").limit(k).collect()
    k = len(first)
    centroids = scaled(np.array([r["vector"] for r in first], np.float64).reshape(k, dims), scale)
    slices = spark.createDataFrame([(b, bytearray(part.tobytes())) for b, part in
                                    enumerate(np.array_split(centroids, blocks, axis=1))], "block int, slice binary")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Lots are numbered as they are read, so they are fixed before anything refers to them.
    lots = column_blocks(usable, dims, blocks, scale).checkpoint()
    points = lots.select("lot", "block", "points").repartition(partitions, "lot").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds if k else 0):
        chosen = nearest(partial_distances(points, slices, k), k)
        slices = moved_slices(points, chosen, slices, k).checkpoint()
    chosen = nearest(partial_distances(points, slices, k), k) if k else \
        spark.createDataFrame([], "lot long, cluster array<int>, distance array<long>")
    assigned = lots.where("block = 0").join(chosen, "lot") \
        .select(F.inline(F.arrays_zip(F.col("ids").alias("id"), "cluster", "distance"))).checkpoint()
    points.unpersist()

    def whole(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, "<i8").reshape(k, -1) for _, s in
                 sorted(zip(table["block"].to_pylist(), table["slice"].to_pylist()))]
        return pa.table({"cluster": pa.array(range(k), pa.int32()), "centroid": list(np.concatenate(parts, axis=1))},
                        pa.schema([("cluster", pa.int32()), ("centroid", pa.list_(pa.int64()))]))

    return assigned, slices.where(F.lit(k > 0)).groupBy().applyInArrow(whole, "cluster int, centroid array<long>")
