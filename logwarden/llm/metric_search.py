"""Exact search for the highest inner products with M-trees.

Rows are dealt into shards of bounded size and queries into blocks; every task
builds the M-tree of one shard and searches it best-first for one block.  One
more component makes all rows equally long, after which the highest inner
products are the nearest points, so the triangle inequality applies: a page or
an entry is passed over, without computing its distance, when stored radii and
distances to the parent prove it farther than the results so far.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.vectors import groups_for, is_usable, matrix

#: Rows in one M-tree and queries in one block, on average.
SHARD_ROWS, QUERY_ROWS = 16_384, 2_048
#: Entries on one page of the tree.
PAGE = 256


@dataclass
class Page:
    """A node of the tree: its entries, their distances to its centre, and its covering radius."""

    centre: np.ndarray
    entries: np.ndarray
    to_centre: np.ndarray
    radius: float
    children: list[Page] = field(default_factory=list)
    radii: np.ndarray | None = None
    centres: np.ndarray | None = None


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def build(points: np.ndarray, rows: np.ndarray, centre: np.ndarray, random: np.random.Generator) -> Page:
    """The page that covers ``rows`` of ``points`` around ``centre``."""
    away = distances(points[rows], centre)
    page = Page(centre, rows, away, away.max(initial=0.0))
    if len(rows) <= PAGE or page.radius == 0:
        return page
    pivots = points[random.choice(rows, min(PAGE, -(-len(rows) * 2 // PAGE)), replace=False)]
    nearest = np.argmin(np.stack([distances(points[rows], p) for p in pivots]), axis=0)
    parts = [(pivots[k], rows[nearest == k]) for k in np.unique(nearest)]
    if len(parts) < 2:
        return page
    page.children = [build(points, part, pivot, random) for pivot, part in parts]
    page.radii = np.array([c.radius for c in page.children])
    page.centres = np.stack([c.centre for c in page.children])
    page.to_centre = distances(page.centres, centre)
    return page


class Tree:
    """M-tree over integer vectors, searched by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lengths = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.longest = lengths.max()
        self.points = np.column_stack([vectors, np.sqrt(self.longest - lengths)])
        self.root = build(self.points, np.arange(len(ids)), self.points[0], np.random.default_rng(0))

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(score, id)`` of the ``k`` highest scores, ties to the smaller id, without the query's own rows."""
        point = np.append(query, 0.0)
        squares = float((point**2).sum()) + self.longest
        best: list[tuple[int, int]] = []  # a heap of (score, -id): the worst on top
        reach = np.inf
        start = float(distances(self.root.centre[None], point)[0])
        waiting = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        order = 1
        while waiting:
            bound, _, to_page, page = heapq.heappop(waiting)
            if bound > reach:
                break
            if page.children:
                near = np.flatnonzero(np.abs(to_page - page.to_centre) - page.radii <= reach)
                away = distances(page.centres[near], point)
                for i, distance in zip(near.tolist(), away.tolist()):
                    if (bound := max(0.0, distance - page.children[i].radius)) <= reach:
                        heapq.heappush(waiting, (bound, order, distance, page.children[i]))
                        order += 1
                continue
            rows = page.entries[np.abs(to_page - page.to_centre) <= reach]
            rows = rows[self.ids[rows] != own_id]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for item in zip(scores.tolist(), (-self.ids[rows]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
            if len(best) == k:  # with room for rounding, so that ties are still looked at
                reach = np.sqrt(max(0.0, squares - 2.0 * best[0][0])) * (1 + 1e-9) + 1e-3
        return [(score, -row) for score, row in best]


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best rows for every query.

    Components are turned into ``floor(scale * x)`` and scores are their exact
    integer inner products; ties go to the smaller id.  A row with the query's
    own id is no candidate.  Vectors, or ids, that are null or hold null or
    non-finite components take no part.  Vectors only meet others of their length.
    """
    def whole(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.where(F.col(id_col).isNotNull() & is_usable(vector)) \
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.size(vector).alias("size"))

    rows, queries = whole(rows), whole(queries)
    shards, blocks = groups_for(rows, SHARD_ROWS), groups_for(queries, QUERY_ROWS)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    met = rows.select("*", F.lit(False).alias("asks"), dealt(shards).alias("shard"), numbers(blocks).alias("block")) \
        .unionByName(queries.select("*", F.lit(True).alias("asks"), numbers(shards).alias("shard"),
                                    dealt(blocks).alias("block")))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asks, held = part[part["asks"]], part[~part["asks"]]
        found = []
        if len(asks) and len(held):
            tree = Tree(held["vec_id"].to_numpy(), matrix(held["vector"], np.int64))
            for own, query in zip(asks["vec_id"], asks["vector"]):
                found += [(own, row, score) for score, row in tree.search(own, np.asarray(query, np.int64), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = met.groupBy("shard", "block", "size").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
