"""Hard negatives for contrastive training, found with packed R-trees.

For each anchor the nearest vectors of its own label are its positives. A hard
negative has another label and a score within a window below a positive's score:
close enough to teach something, not so close that its label may be wrong.

Vectors are range-partitioned into shards of bounded size. Each shard's R-tree is
packed by sorting and tiling: leaves hold neighbours in a few coordinates, upper
levels hold runs of pages, and every page keeps its least and greatest value in
each coordinate. These give each coordinate's least and greatest share of an inner
product, so a page's scores are bounded without looking at its vectors. An anchor
opens pages best first; pages outside all its windows, or strictly below the last
place of every list, are never opened. A shard's vectors come first in its
partition and anchors stream past the finished tree, so trees are built once and
memory stays bounded however many anchors there are.

Edge cases: vectors that are null, empty, or hold null or non-finite components and
rows without a label take no part; shorter vectors count as ending in zeros; equal
scores rank by the smaller ``vec_id``; a positive with a negative score has no
window; rows that share an anchor's id count as the anchor itself. Scores are exact
while they fit in 64 bits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged
from ledger_audit.llm.vectors import as_matrix, sound_vectors

POSITIVES = 5
NEGATIVES = 3
SCALE = 256
WINDOW = (50, 95)  # percent of the positive's score
SHARD_VECTORS = 65536
LEAST_SHARD = 4096
LEAF = 128
FAN = 16
EXACT_DOUBLE = 2**53
FLOOR, CEILING = -(2**63), 2**63 - 1


def tiled(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the points in which each run of ``leaf`` is a tile, cut by the widest coordinates first."""
    axes = np.argsort(-(points.max(axis=0) - points.min(axis=0)), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or depth == len(axes):
            return [rows]
        slabs = int(np.ceil(pages ** (1 / (len(axes) - depth))))
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        size = -(-pages // slabs) * leaf
        return [tile for i in range(0, len(rows), size) for tile in cut(rows[i : i + size], depth + 1)]

    return np.concatenate(cut(np.arange(len(points)), 0))


class PackedTree:
    """Points in tile order under levels of bounding boxes; level 0 bounds the leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = tiled(points)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.largest = float(np.abs(points.astype(float)).max())
        low = high = self.points
        self.levels, run = [], LEAF
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), run)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low.astype(float), high.astype(float)))
            run = FAN
        self.doubles = self.points.astype(float)

    def bounds(self, level: int, pages: slice, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each page's box allows, with room for rounding."""
        low, high = (side[pages] for side in self.levels[level])
        up, down = np.maximum(anchor, 0.0), np.minimum(anchor, 0.0)
        room = 1e-12 * self.largest * (up - down).sum()
        return low @ up + high @ down - room, high @ up + low @ down + room

    def scores(self, rows: slice, anchor: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(anchor.astype(float)).sum()) < EXACT_DOUBLE:
            return (self.doubles[rows] @ anchor.astype(float)).astype(np.int64)
        return self.points[rows] @ anchor

    def best(self, anchor: np.ndarray, anchor_id: int, label: int, same: bool, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores its ``k`` best ``(-score, id)`` among rows of the same, or any other, label."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        as_double = anchor.astype(float)

        def wanted(least: float, most: float) -> bool:
            return any(
                least <= high and most >= low and (len(rows) < k or min(most, high) >= -rows[-1][0])
                for rows, (low, high) in zip(found, windows)
            )

        top = len(self.levels) - 1
        queue = [(-np.inf, top, 0, -np.inf)]
        while queue:
            most, level, page, least = heapq.heappop(queue)
            if not wanted(least, -most):
                continue
            if level:
                children = slice(page * FAN, (page + 1) * FAN)
                lows, highs = self.bounds(level - 1, children, as_double)
                for i, (low, high) in enumerate(zip(lows.tolist(), highs.tolist())):
                    if wanted(low, high):
                        heapq.heappush(queue, (-high, level - 1, page * FAN + i, low))
                continue
            rows = slice(page * LEAF, (page + 1) * LEAF)
            scores, ids = self.scores(rows, anchor), self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != anchor_id)
            for i, (low, high) in enumerate(windows):
                last = -found[i][-1][0] if len(found[i]) == k else low
                hit = fits & (scores >= max(low, last)) & (scores <= high)
                if hit.any():
                    found[i] = heapq.nsmallest(k, [*found[i], *zip((-scores[hit]).tolist(), ids[hit].tolist())])
        return found


def _search(same: bool, k: int):
    """Builds each shard's tree from the rows that come first and runs the anchors after them through it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            shards, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            points, windows = as_matrix(batch.column("v")), batch.column("windows")
            found = []
            edges = np.flatnonzero(np.diff(shards) | np.diff(asks.astype(np.int64))) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(shards)]):
                if shards[start] != shard:
                    shard, parts, tree = shards[start], [], None
                if not asks[start]:
                    parts.append((ids[start:end], labels[start:end], points[start:end]))
                    continue
                if tree is None and parts:
                    tree, parts = PackedTree(*(np.concatenate(p) for p in zip(*parts))), []
                for i in range(start, end) if tree else ():
                    spans = [(w["low"], w["high"]) for w in windows[i].as_py()]
                    best = tree.best(points[i], int(ids[i]), int(labels[i]), same, spans, k)
                    found += [(int(ids[i]), *span, vec_id, -score) for span, rows in zip(spans, best) for score, vec_id in rows]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "low", "high", "vec_id", "score"])

    return search


def _best_rows(shards: DataFrame, count: int, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all shards for each anchor and window, with ``place`` from 1."""
    asked = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).withColumn("asks", F.lit(True))
    stored = shards.withColumns({"asks": F.lit(False), "windows": F.lit(None).cast("array<struct<low:long,high:long>>")})
    dealt = stored.unionByName(asked).repartitionByRange(count, "shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(_search(same, k), "anchor_id long, low long, high long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """The best ``negatives`` within each positive's window, for the best ``positives`` of each anchor.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``anchors`` is a condition on ``vec_id`` and ``label``. Scores are inner products
    of components times 256, rounded down. Columns of the result: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    spark = vectors.sparkSession
    sound = sound_vectors(vectors.where(F.col("label").isNotNull()), "vec_id", "label")
    whole = F.transform("v", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    points = staged(sound.select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("v")), "mining")
    total = points.count()
    count = max(1, -(-total // SHARD_VECTORS), min(spark.sparkContext.defaultParallelism, -(-total // LEAST_SHARD)))
    spread = points.repartitionByRange(count, F.get("v", F.lit(0)), F.xxhash64("vec_id", "v"))
    shards = staged(spread.withColumn("shard", F.spark_partition_id()), "shards")
    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1

    every = F.array(F.struct(F.lit(FLOOR).alias("low"), F.lit(CEILING).alias("high")))
    asked = points.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"))
    asked = staged(asked.select("vec_id", "row.label", "row.v", every.alias("windows")), "anchors")
    near = staged(_best_rows(shards, count, asked, True, positives), "positives")

    low = F.ceil(F.col("score").cast("decimal(20,0)") * window[0] / 100).cast("long")
    high = F.floor(F.col("score").cast("decimal(20,0)") * window[1] / 100).cast("long")
    near = near.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    spans = near.groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    narrowed = asked.drop("windows").join(spans.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    far = _best_rows(shards, count, narrowed, False, negatives)
    return near.join(far, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
