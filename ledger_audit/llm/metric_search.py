"""Exact search for the highest inner products with M-trees.

Vectors become integers, and one more coordinate gives all the same length, so
the highest inner product is the smallest distance and the triangle inequality
holds. Vectors are dealt into shards of bounded size; a shard's M-tree keeps pages
of entries with covering radii and distances to their parents. A query walks a
tree best first and leaves out, without computing a distance, whatever those
stored bounds prove to be too far. Queries come in blocks, and the best of all
shards are merged.

Edge cases: vectors that are null, empty, or hold null or non-finite components
take no part; shorter vectors count as ending in zeros; equal scores rank by the
smaller ``vec_id``; repeated ids are rows of their own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged

NEIGHBOURS = 10
SCALE = 1024
SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
PAGE = 96
SLACK = 1e-6


def _distances(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - pivot) ** 2).sum(axis=1))


class Page:
    """A node: its pivot's place among the points, covering radius, and entries with parent distances."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, pivot: int, draw: np.random.Generator):
        away = _distances(points[rows], points[pivot])
        self.pivot, self.radius, self.leaf = pivot, float(away.max()), len(rows) <= PAGE
        if self.leaf:
            self.entries, self.parent_distances, self.radii = rows, away, np.zeros(len(rows))
            return
        pivots = draw.choice(rows, min(PAGE, 2 * -(-len(rows) // PAGE)), replace=False)
        squares = (points[pivots] ** 2).sum(axis=1) - 2 * points[rows] @ points[pivots].T
        nearest = squares.argmin(axis=1)
        parts = [(rows[nearest == i], p) for i, p in enumerate(pivots) if (nearest == i).any()]
        if max(len(r) for r, _ in parts) > len(rows) // 2:  # copies of one vector: cut them evenly
            parts = [(r, r[0]) for r in np.array_split(rows[np.argsort(nearest, kind="stable")], len(pivots))]
        self.pages = [Page(points, r, int(p), draw) for r, p in parts]
        self.entries = np.array([p.pivot for p in self.pages])
        self.parent_distances = _distances(points[self.entries], points[pivot])
        self.radii = np.array([p.radius for p in self.pages])


def nearest_in_tree(root: Page, points: np.ndarray, query: np.ndarray, k: int, skip: np.ndarray, ids: np.ndarray) -> list[tuple]:
    """The ``k`` best ``(-score, id)`` of the tree; ``skip`` marks rows that take no part."""
    size = float(query @ query + points[0] @ points[0])
    best: list[tuple] = []
    limit = np.inf
    start = float(_distances(points[root.pivot][None], query)[0])
    queue = [(max(0.0, start - root.radius), 0, start, root)]
    pushed = 0
    while queue:
        bound, _, to_pivot, page = heapq.heappop(queue)
        if bound > limit + SLACK:
            break
        near = np.abs(to_pivot - page.parent_distances) - page.radii <= limit + SLACK
        rows = page.entries[near]
        if page.leaf:
            rows = rows[~skip[rows]]
            scores = np.rint(points[rows] @ query).astype(np.int64)
            best = heapq.nsmallest(k, [*best, *zip((-scores).tolist(), ids[rows].tolist())])
            if len(best) == k:
                limit = np.sqrt(max(0.0, size + 2 * best[-1][0]))
        else:
            away = _distances(points[rows], query)
            for child, distance in zip(np.flatnonzero(near).tolist(), away.tolist()):
                pushed += 1
                lower = max(0.0, distance - page.pages[child].radius)
                if lower <= limit + SLACK:
                    heapq.heappush(queue, (lower, pushed, distance, page.pages[child]))
    return best


def _search(k: int, longest: int):
    """Builds one shard's tree and runs one block of queries through it."""

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = max(vectors["v"].map(len).max(), queries["v"].map(len).max())
            spread = lambda column: np.stack([np.pad(v, (0, width - len(v))) for v in column]).astype(np.float64)
            vectors = vectors.sort_values("vec_id")
            ids, points = vectors["vec_id"].to_numpy(), spread(vectors["v"])
            points = np.column_stack([points, np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0.0))])
            tree = Page(points, np.arange(len(points)), 0, np.random.default_rng(7))
            for query_id, query in zip(queries["vec_id"].tolist(), spread(queries["v"])):
                best = nearest_in_tree(tree, points, np.append(query, 0.0), k, ids == query_id, ids)
                found += [(query_id, vec_id, -score) for score, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` highest inner products among ``vectors``, its own id left out.

    Both tables have ``vec_id`` and ``embedding``. Columns of the result:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """

    def whole(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
        return df.where(sound & (F.size("embedding") > 0)).select("vec_id", parts.alias("v"))

    points = staged(whole(vectors), "vectors")
    asked = staged(whole(queries), "queries")
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    total, longest = points.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0))).first()
    shards, blocks = 1 + total // SHARD_VECTORS, 1 + asked.count() // BLOCK_QUERIES
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    trees = points.select("vec_id", "v", own(shards).alias("shard"), every(blocks).alias("block"))
    asked = asked.select("vec_id", "v", own(blocks).alias("block"), every(shards).alias("shard"))
    found = (
        trees.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(_search(k, longest), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
