"""Packing token pieces into fixed windows by non-negative least squares.

Piece lengths are few, so packing works on their histogram. Shallow combinations
of two or three length classes that fill a window are enumerated; non-negative
least squares finds how often to repeat each so that together they use up the
histogram; the counts are rounded down and what remains is packed greedily,
longest first. The plan's size depends on the window, never on the corpus. Pieces
then look up their place by their rank among the pieces of their length.

Edge cases: an empty table gives an empty result; pieces as long as the window
fill one alone; repeated rows are pieces of their own.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_audit.llm.staging import staged

WINDOW = 2048
CLASS_WIDTH = 8
RANKED_TOGETHER = 500_000


def combinations(classes: int) -> np.ndarray:
    """All pairs and triples of classes 1.. that add up to ``classes``; 0 stands for no piece."""
    pairs = [(a, classes - a, 0) for a in range(1, classes // 2 + 1)]
    triples = [
        (a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)
    ]
    return np.array(pairs + triples, dtype=np.int64).reshape(-1, 3)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimises ``|a x - b|`` over ``x >= 0`` by active sets."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    least = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        enter = int(np.argmax(gain))
        if gain[enter] <= least:
            break
        active[enter] = True
        while True:
            used = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[used] = solved
                break
            falling = solved <= 0
            current = x[used]
            step = np.min(current[falling] / np.maximum(current[falling] - solved[falling], 1e-300))
            x[used] = current + step * (solved - current)
            active[used[falling & (x[used] <= least)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(histogram: dict[int, int], window: int = WINDOW, width: int = CLASS_WIDTH) -> list[tuple]:
    """Groups ``(windows, ((length, pieces), ...))`` that use up the histogram."""
    left = {n: c for n, c in histogram.items() if c and n < window}
    groups = [(histogram[window], ((window, 1),))] if histogram.get(window) else []
    if not left:
        return groups
    classes = window // width
    members: list[list[int]] = [[] for _ in range(classes + 1)]
    for n in sorted(left):
        members[-(-n // width)].append(n)
    totals = np.array([sum(left[n] for n in m) for m in members], dtype=float)
    shapes = combinations(classes)
    fills = np.zeros((classes + 1, len(shapes)))
    for column in shapes.T:
        np.add.at(fills, (column, np.arange(len(shapes))), column > 0)
    repeats = np.floor(nonnegative_least_squares(fills, totals) + 1e-6).astype(int)

    for shape in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[shape])
        parts = [int(c) for c in shapes[shape] if c]
        while wanted > 0:
            lengths = []
            for c in parts:
                free = [n for n in members[c] if left[n] > lengths.count(n)]
                if free:
                    lengths.append(free[-1])
            if len(lengths) < len(parts):
                break
            counted = tuple((n, lengths.count(n)) for n in sorted(set(lengths), reverse=True))
            times = min([wanted, *(left[n] // m for n, m in counted)])
            for n, m in counted:
                left[n] -= m * times
            groups.append((times, counted))
            wanted -= times
    return groups + _pack_greedily(left, window)


def _pack_greedily(left: dict[int, int], window: int) -> list[tuple]:
    """Longest pieces first, each into the fullest window that still takes it."""
    spaces: list[int] = []
    open_groups: dict[int, list[tuple]] = {}

    def keep(space: int, windows: int, parts: tuple) -> None:
        if windows:
            if space not in open_groups:
                insort(spaces, space)
                open_groups[space] = []
            open_groups[space].append((windows, parts))

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                windows, parts = open_groups[space].pop()
                if not open_groups[space]:
                    del open_groups[space], spaces[at]
            else:
                space, parts = window, ()
                windows = -(-count // (window // length))
            each = space // length
            full = min(windows, count // each)
            rest = min(count - full * each, each - 1) if full < windows else 0
            keep(space - each * length, full, (*parts, (length, each)))
            if rest:
                keep(space - rest * length, 1, (*parts, (length, rest)))
            keep(space, windows - full - bool(rest), parts)
            count -= full * each + rest
    return [g for groups in open_groups.values() for g in groups]


def _places(groups: list[tuple]) -> np.ndarray:
    """Rows (length, first rank, pieces a window, first window, offset), sorted by length and rank."""
    rows, used, window = [], {}, 0
    for windows, parts in groups:
        offset = 0
        for length, each in parts:
            rows.append((length, used.get(length, 0), each, window, offset))
            used[length] = used.get(length, 0) + windows * each
            offset += length * each
        window += windows
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, width: int = CLASS_WIDTH) -> DataFrame:
    """``pieces`` (``doc_id``, ``start``, ``length`` and any others) with ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in parallel: a hash deals them into parts
    of bounded size, and a part's numbers continue where the one before ended.
    """
    pieces = staged(pieces, "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_windows(histogram, window, width))
    parts = 1 + sum(histogram.values()) // RANKED_TOGETHER
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    firsts = firsts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = (
        dealt.withColumn("nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")))
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("first") + F.col("nth") - 1)
        .drop("part", "first", "nth")
    )
    schema = T.StructType(
        [f for f in ranked.schema if f.name != "rank"]
        + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    lookup = places[:, 0] * (1 << 50) + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            found = places[np.searchsorted(lookup, length * (1 << 50) + rank, side="right") - 1]
            nth = rank - found[:, 1]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "rank"]
            sequence, offset = found[:, 3] + nth // found[:, 2], found[:, 4] + nth % found[:, 2] * length
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], schema.names)

    return ranked.mapInArrow(place, schema)
