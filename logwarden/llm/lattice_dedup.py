"""Near-duplicate vectors by hashing to the E8 lattice.

Each table projects unit vectors to eight random directions and decodes the
result to the nearest point of the E8 lattice, the densest packing in eight
dimensions, so a cell is nearly a ball.  A vector is filed under its own cell
and under the neighbouring cells that its residual points to.  Vectors that
meet in a cell are compared by cosine, in blocks of bounded size; only counts
and links to local group roots leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.operators.components import connected_components
from logwarden.llm.vectors import groups_for, is_usable, matrix

#: Rows of one cell that are compared at a time; larger cells are split into blocks.
BLOCK = 2048
#: Rows of many small cells that one call handles.
CALL_ROWS = 20_000


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1.0, 1.0), repeat=2):
            step = [0.0] * 8
            step[i], step[j] = a, b
            whole.append(step)
    return np.array(half + whole)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    near = np.rint(points)
    off = points - near
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[rows]).argmax(axis=1)
    near[rows, worst] += np.where(off[rows, worst] >= 0, 1.0, -1.0)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Nearest E8 point: the closer of the even integers and the same shifted by a half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, probes: int, width: float) -> np.ndarray:
    """Cell numbers of each unit vector: its own and ``probes`` neighbours in every table."""
    random = np.random.default_rng(units.shape[1])
    steps = lattice_steps()
    mix = np.random.default_rng(0).integers(1, 1 << 62, 9) * 2 + 1
    cells = []
    for table in range(tables):
        points = units @ random.standard_normal((units.shape[1], 8)) / width
        own = nearest_lattice_point(points)
        toward = np.argsort(-((points - own) @ steps.T), axis=1, kind="stable")[:, :probes]
        found = np.concatenate([own[:, None], own[:, None] + steps[toward]], axis=1)
        tag = np.full((*found.shape[:2], 1), table + tables * units.shape[1])
        number = (np.concatenate([2 * found, tag], axis=2).astype(np.int64) * mix).sum(axis=2)
        number ^= number >> 29
        cells.append(number * 0x5851F42D4C957F2D)
    return np.concatenate(cells, axis=1)


def _cells_of(tables: int, probes: int, width: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)], np.int64)
            out = [None] * len(lengths)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                vectors = np.stack([np.asarray(batch.column(1)[int(i)].values, np.float64) for i in rows])
                for i, found in zip(rows, lattice_cells(unit(vectors), tables, probes, width)):
                    out[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                             ["rep", "vector", "copies", "cells"])
    return cells


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, without overflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compare_cell(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """Links among the vectors of one cell (or between two of its blocks).

    A pair counts only in the smallest cell number that both vectors share, so
    no link is counted twice.  Returns, for each vector with links here, the
    linked rows counted and the smallest vector that its links reach.
    """
    units, cells = unit(matrix(rows["vector"])), matrix(rows["cells"], np.int64)
    reps, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
    a, b = np.nonzero(np.triu(units @ units.T >= least, 1))
    block = rows["block"].to_numpy()
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        across = block[a] != block[b]
        a, b = a[across], b[across]
    if not len(a):
        return None
    here = rows["cell"].iloc[0]
    counts = np.zeros(len(rows), np.int64)
    for s in range(0, len(a), 100_000):
        x, y = a[s:s + 100_000], b[s:s + 100_000]
        shared = (cells[x][:, :, None] == cells[y][:, None, :]).any(axis=2)
        first = np.where(shared, cells[x], np.iinfo(np.int64).max).min(axis=1) == here
        np.add.at(counts, x[first], copies[y[first]])
        np.add.at(counts, y[first], copies[x[first]])
    root = np.argsort(np.argsort(reps))
    names = np.sort(reps)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if np.array_equal(root, before):
            break
    linked = np.union1d(a, b)
    return pd.DataFrame({"rep": reps[linked], "links": counts[linked], "root": names[root[linked]]})


def near_duplicates(vectors: DataFrame, least: float = 0.95, tables: int = 5, probes: int = 2, width: float = 1.4,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors link when their cosine is at least ``least``.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the row that stands for its group.  Vectors that
    are null, zero, or hold null or non-finite components link with nothing, nor
    do vectors of different lengths.  Equal vectors are collapsed before hashing,
    so copies cost nothing.  Other columns are ignored.

    ``width`` is the size of a lattice cell relative to the projections; with the
    defaults about 99.9% of the pairs at the threshold meet in some cell.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")) \
        .where("rep is not null").select("rep", "vector", "copies").checkpoint()
    kind = rows.schema["vec_id"].dataType.simpleString()
    filed = distinct.mapInArrow(_cells_of(tables, probes, width),
                                f"rep {kind}, vector array<double>, copies long, cells array<long>")
    filed = filed.select("*", F.explode(F.array_distinct("cells")).alias("cell"))
    crowded = filed.groupBy("cell").count().where("count > 1") \
        .select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = filed.join(crowded, "cell").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")) \
        .drop("blocks", "other").checkpoint()
    calls = groups_for(met, CALL_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [compare_cell(cell.reset_index(drop=True), least)
                 for _, cell in rows.groupby(["cell", "low", "high"], sort=False) if len(cell) > 1]
        found = [x for x in found if x is not None]
        return pd.concat(found) if found else pd.DataFrame({"rep": [], "links": [], "root": []})

    links = met.groupBy(F.pmod(F.xxhash64("cell", "low", "high"), F.lit(calls))) \
        .applyInPandas(compare, f"rep {kind}, links long, root {kind}").checkpoint()
    groups = connected_components(links, "rep", "root")
    named = distinct.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left") \
        .join(groups, F.col("rep") == F.col("node"), "left") \
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    linked = rows.where(usable).join(named, "vector", "left").drop("vector")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long"))) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
