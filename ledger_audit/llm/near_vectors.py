"""Near copies among embeddings: links between vectors of a high cosine, and their connected components.

Random hyperplanes cut space into buckets, once per table; vectors at a small angle
fall on the same side of most planes and so meet in some bucket. Bits per bucket
grow with the logarithm of the rows, which keeps chance meetings rare, and the
number of tables follows from the wanted recall at the lowest linked cosine. Every
pair that meets is compared exactly, in the first table in which it meets.

Groups of copies, however large, are never compared with themselves. A vector within
half the linking angle of another one, its centre, belongs to the centre's ball, and
by the triangle inequality all vectors of a ball are linked. Only buckets holding
several balls are compared, between balls, in blocks of bounded size.

Edge cases: vectors that are null, empty or zero, or hold null or non-finite
components, link with nothing; shorter vectors count as ending in zeros; rows that
share an id are one vector, the smallest of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.components import components
from ledger_audit.llm.staging import staged
from ledger_audit.llm.vectors import as_matrix, sound_vectors

SIMILARITY = 0.9
RECALL = 0.95
SPARE_BITS = 3
CENTRE_TABLES = 16
BLOCK = 1024
COMPARED_AT_ONCE = 1 << 21
GRID = 1 << 20


def directions(column: pa.Array) -> np.ndarray:
    """The vectors scaled to length one."""
    v = as_matrix(column).astype(float)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class SignTables:
    """``tables`` sets of ``bits`` hyperplanes; a vector's side of each plane gives its bucket.

    Directions and planes are rounded to whole numbers, so the side of a plane never
    depends on the order of a sum.
    """

    bits: int
    tables: int

    @staticmethod
    def sized(rows: int, similarity: float, recall: float) -> SignTables:
        bits = max(1, math.ceil(math.log2(max(rows, 2)))) + SPARE_BITS
        meet = (1 - math.acos(similarity) / math.pi) ** bits
        return SignTables(bits, math.ceil(math.log(1 - recall) / math.log(1 - meet)))

    def codes(self, units: np.ndarray, tables: int | None = None) -> np.ndarray:
        """One column per table, each number naming a bucket of that table."""
        planes = np.rint(np.random.default_rng(11).normal(size=(self.tables, units.shape[1], self.bits)) * 1024)[:tables]
        whole, powers = np.rint(units * GRID), 1 << np.arange(self.bits)
        return np.stack([(whole @ p >= 0) @ powers + (t << self.bits) for t, p in enumerate(planes)], axis=1)


def _buckets(points: DataFrame, signs: SignTables, tables: int | None = None) -> DataFrame:
    """``vec_id``, ``ball`` and ``bucket`` for every vector and table."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = signs.codes(directions(batch.column("v")), tables)
                repeated = {c: np.repeat(batch.column(c).to_numpy(), codes.shape[1]) for c in ("vec_id", "ball")}
                yield pa.RecordBatch.from_pydict({**repeated, "bucket": codes.ravel()})

    return points.select("vec_id", "ball", "v").mapInArrow(place, "vec_id long, ball long, bucket long")


def _with_balls(points: DataFrame, signs: SignTables, similarity: float) -> DataFrame:
    """The points with ``ball``, the id of the centre each belongs to (its own where it has no other).

    The least vector of a bucket is a centre for the others. It counts only if it
    is within half the linking angle and is itself in no other ball.
    """
    met = _buckets(points.withColumn("ball", F.col("vec_id")), signs, CENTRE_TABLES).drop("ball")
    least = met.groupBy("bucket").agg(F.min("vec_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    chosen = met.join(least, "bucket").where("centre < vec_id").groupBy("vec_id").agg(F.min("centre").alias("centre"))
    centres = points.select(F.col("vec_id").alias("centre"), F.col("v").alias("middle"))
    pairs = points.join(chosen, "vec_id").join(centres, "centre").select("vec_id", "centre", "v", "middle")
    close = math.cos(math.acos(similarity) / 2)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = (directions(batch.column("v")) * directions(batch.column("middle"))).sum(axis=1)
                yield batch.select(["vec_id", "centre"]).filter(pa.array(cosine > close + 1e-9))

    held = staged(pairs.mapInArrow(within, "vec_id long, centre long"), "balls")
    held = held.join(held.select(F.col("vec_id").alias("centre")), "centre", "left_anti")
    return points.join(held, "vec_id", "left").select("vec_id", F.coalesce("centre", "vec_id").alias("ball"), "v")


def _blocks(points: DataFrame, signs: SignTables) -> DataFrame:
    """The vectors of every bucket with several balls, dealt into pairs of blocks to compare.

    The largest ball of a bucket has blocks of its own, with negative numbers, and
    these meet only the blocks of the others.
    """
    met = _buckets(points, signs)
    mixed = met.groupBy("bucket").agg(F.min("ball").alias("first"), F.max("ball").alias("last")).where("first < last")
    met = staged(met.join(mixed.select("bucket"), "bucket"), "meetings")
    balls = met.groupBy("bucket", "ball").agg(F.count("*").alias("n"))
    sizes = balls.groupBy("bucket").agg(F.max(F.struct("n", "ball")).alias("main"), F.sum("n").alias("n"))
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select("bucket", F.col("main.ball").alias("main"), parts(F.col("main.n")).alias("own"), parts(F.col("n") - F.col("main.n")).alias("others"))
    slot = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    in_main = F.col("ball") == F.col("main")
    placed = met.join(sizes, "bucket").withColumn("slot", F.when(in_main, -1 - slot(F.col("own"))).otherwise(slot(F.col("others"))))
    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda o: F.struct(F.least(o, "slot").alias("low"), F.greatest(o, "slot").alias("high")))
    with_main = F.transform(F.sequence(-F.col("own"), F.lit(-1)), lambda m: F.struct(m.alias("low"), F.col("slot").alias("high")))
    pairs = F.when(in_main, with_others).otherwise(F.concat(with_others, with_main))
    dealt = placed.select("vec_id", "bucket", "slot", F.explode(pairs).alias("pair")).select("vec_id", "bucket", "slot", "pair.*")
    return dealt.join(points, "vec_id")


def _least_reached(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges with the least node it reaches."""
    nodes, ends = np.unique(np.stack([u, v]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
    return nodes, nodes[least]


def _compare(signs: SignTables, similarity: float):
    """Counts each vector's links found in its blocks, and ties linked balls together."""

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        column = {c: table.column(c).to_numpy() for c in ("vec_id", "ball", "bucket", "slot", "low", "high")}
        units = directions(table.column("v").combine_chunks())
        codes = signs.codes(units)
        starts = np.flatnonzero(np.r_[True, _changes(column)])
        sizes = np.diff(np.r_[starts, len(units)])
        counts, edges = np.zeros(len(units), np.int64), []
        for size in np.unique(sizes[sizes > 1]).tolist():
            groups = starts[sizes == size]
            for some in np.array_split(groups, -(-len(groups) * size * size // COMPARED_AT_ONCE)):
                rows = some[:, None] + np.arange(size)
                linked = units[rows] @ units[rows].transpose(0, 2, 1) >= similarity
                group, i, j = np.nonzero(linked & np.triu(np.ones((size, size), bool), 1))
                i, j = rows[group, i], rows[group, j]
                new = (column["ball"][i] != column["ball"][j]) & ((column["slot"][i] != column["slot"][j]) | (column["low"][i] == column["high"][i]))
                i, j = i[new], j[new]
                for part in np.array_split(np.arange(len(i)), -(-len(i) * signs.tables // COMPARED_AT_ONCE) or 1):
                    a, b = i[part], j[part]
                    first = (codes[a] == codes[b]).argmax(axis=1) == column["bucket"][a] >> signs.bits
                    a, b = a[first], b[first]
                    counts += np.bincount(a, minlength=len(counts)) + np.bincount(b, minlength=len(counts))
                    edges.append(_least_reached(column["ball"][a], column["ball"][b]))
        some = counts > 0
        yield pa.RecordBatch.from_pydict({"u": column["vec_id"][some], "v": column["vec_id"][some], "links": counts[some]})
        for u, v in edges:
            yield pa.RecordBatch.from_pydict({"u": u, "v": v, "links": np.zeros(len(u), np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            ends = np.flatnonzero(_changes({c: held.column(c).to_numpy() for c in ("bucket", "low", "high")}))
            if len(ends):
                yield from links(held.slice(0, ends[-1] + 1))
                held = held.slice(ends[-1] + 1)
        if held is not None and len(held):
            yield from links(held)

    return compare


def _changes(column: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each row but the first starts another pair of blocks than the row before."""
    return np.logical_or.reduce([np.diff(column[c]) != 0 for c in ("bucket", "low", "high")])


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Every vector's links of at least this cosine, and the least ``vec_id`` its links lead to.

    ``recall`` is the expected share of links found at exactly ``similarity``; closer
    pairs are found more often. Columns: ``vec_id``, ``n_links``, ``component_id``.
    """
    sound = sound_vectors(embeddings, "vec_id").where(F.exists("v", lambda x: x != 0))
    points = staged(sound.groupBy("vec_id").agg(F.min("v").alias("v")), "points")
    signs = SignTables.sized(points.count(), similarity, recall)
    points = staged(_with_balls(points, signs, similarity), "points")
    pairs = ("bucket", "low", "high")
    blocks = _blocks(points, signs).repartition(*pairs).sortWithinPartitions(*pairs)
    found = staged(blocks.mapInArrow(_compare(signs, similarity), "u long, v long, links long"), "links")
    roots = components(found.where("links = 0").select("u", "v"))
    balls = points.groupBy("ball").agg((F.count("*") - 1).alias("inside"))
    outside = found.where("links > 0").groupBy(F.col("u").alias("vec_id")).agg(F.sum("links").alias("outside"))
    placed = (
        points.select("vec_id", "ball")
        .join(balls, "ball")
        .join(roots.withColumnRenamed("node", "ball"), "ball", "left")
        .join(outside, "vec_id", "left")
        .select("vec_id", (F.col("inside") + F.coalesce("outside", F.lit(0))).alias("n_links"), F.coalesce("root", "ball").alias("root"))
    )
    every = embeddings.select("vec_id").distinct().join(placed, "vec_id", "left")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
