"""CSV records from physical lines, without putting a file in one task.

A quoted field may hold newlines, so whether a line starts a record depends on all
lines before it. But a line acts on that question in one of few ways only: whatever
the state before it, the text after it is inside or outside a quoted field. Such
steps combine in any grouping. Lines are therefore followed within chunks, once
for each of the two states a chunk may start in; a table with one row per chunk then
tells which of the two it was.

Quotes are read as CSV readers do: a quote opens a field only at its start; elsewhere
in an unquoted field it is text; inside a quoted field two quotes are one; text
after the closing quote belongs to the field. A quote that is never closed makes the
rest of the file one field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_audit.session import checkpoint_root

# Text that reads as a missing value in any field: the empty field and these
# tokens, compared exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER = r"^\s*[+-]?[0-9]+\s*$"
NUMBER = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Inf|INF|infinity|Infinity|INFINITY)\s*$"

# All repetitions are possessive, so that long fields need no stack.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE = rf'\A(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED}\z'
_FIELD = rf',((?:{_QUOTED}(?:"[^,]*+|\z))|[^,]*+)'
_PARTS = r'\A"([^"]*+(?:""[^"]*+)*+)(?:"([^,]*+))?+\z'


def _follow(df: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Adds ``before0`` and ``before1``, ``after0`` and ``after1``: whether each row starts and ends inside quotes.

    The numbers name the state in which the rows of ``within`` start. A row's own
    step is given by ``end0`` and ``end1``, its end for either state before it.
    """
    rows = Window.partitionBy(*within).orderBy(order)
    upto = rows.rowsBetween(Window.unboundedPreceding, 0)
    turns = df.withColumn("_turns", F.sum(F.when(F.col("end0") & ~F.col("end1"), 1).otherwise(0)).over(upto))
    fixed = F.when(F.col("end0") == F.col("end1"), F.struct(F.col("end0").cast("int").alias("inside"), "_turns"))
    seen = turns.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(upto))

    def after(start: int) -> Column:
        since = F.col("_fixed.inside") + F.col("_turns") - F.col("_fixed._turns")
        return F.coalesce(since, F.col("_turns") + start) % 2 == 1

    ended = seen.withColumns({"after0": after(0), "after1": after(1)}).drop("_turns", "_fixed")
    return ended.withColumns({f"before{s}": F.lag(f"after{s}", 1, bool(s)).over(rows) for s in (0, 1)})


def assemble_records(lines: DataFrame, file: str, chunk: str, position: str) -> DataFrame:
    """One row per record: ``file``, ``first`` (the position of its first line) and ``text``.

    ``lines`` has a ``text`` per physical line. ``position`` orders a file's lines
    and ``chunk`` cuts that order into runs.
    """
    text = F.col("text")
    steps = lines.withColumns({"end0": ends_inside(text), "end1": ends_inside(F.concat(F.lit('"'), text))})
    keys = [file, chunk]
    upto = Window.partitionBy(*keys).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    followed = _follow(steps, keys, position).withColumns(
        {f"first{s}": F.last(F.when(~F.col(f"before{s}"), F.col(position)), ignorenulls=True).over(upto) for s in (0, 1)}
    )
    last = F.max_by(F.struct(F.col("after0").alias("end0"), F.col("after1").alias("end1"), "first0", "first1"), position)
    chunks = _follow(followed.groupBy(*keys).agg(last.alias("last")).select(*keys, "last.*"), [file], chunk)
    known = lambda: F.when(F.col("before0"), F.col("first1")).otherwise(F.col("first0"))
    earlier = Window.partitionBy(file).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(*keys, F.col("before0").alias("inside"), F.last(known(), ignorenulls=True).over(earlier).alias("open"))
    first = F.coalesce(F.when(F.col("inside"), F.col("first1")).otherwise(F.col("first0")), F.col("open"))
    numbered = followed.join(starts, keys).select(file, first.alias("first"), F.struct(F.col(position).alias("at"), "text").alias("line"))
    in_order = F.array_sort(F.collect_list("line"))
    return numbered.groupBy(file, "first").agg(F.concat_ws("\n", F.transform(in_order, lambda line: line["text"])).alias("text"))


def _states(end0: np.ndarray, end1: np.ndarray, inside: bool) -> np.ndarray:
    """Whether each line ends inside quotes, given its end for either state before it and the first line's state."""
    turns = np.cumsum(end0 & ~end1)
    fixed = np.maximum.accumulate(np.where(end0 == end1, np.arange(len(end0)), -1))
    since = np.where(fixed >= 0, end0[fixed] + turns - turns[fixed], turns + inside)
    return since % 2 == 1


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """A batch's rows by file and split."""
    file, block = (batch.column(c).to_numpy() for c in ("file", "block"))
    edges = np.flatnonzero(np.r_[True, (np.diff(file) != 0) | (np.diff(block) != 0), True]) if len(file) else [0]
    for a, b in zip(edges[:-1], edges[1:]):
        yield (int(file[a]), int(block[a])), batch.slice(a, b - a)


def _ends(rows: pa.RecordBatch, inside: bool) -> np.ndarray:
    return _states(*(rows.column(c).to_numpy(zero_copy_only=False) for c in ("end0", "end1")), inside)


def _follow_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every split's end for either state before it."""
    ends: dict[tuple[int, int], tuple[bool, bool]] = {}
    for batch in batches:
        for split, rows in _runs(batch):
            ends[split] = tuple(bool(_ends(rows, start)[-1]) for start in ends.get(split, (False, True)))
    found = [{"file": f, "block": b, "end0": e[0], "end1": e[1]} for (f, b), e in ends.items()]
    if found:
        yield pa.RecordBatch.from_pylist(found)


def _cut(heads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins each split's lines to records; with ``heads``, only the lines before its first record.

    ``unended`` marks what goes on in the next split.
    """

    def rows_of(split: tuple[int, int], texts: list[str], top: bool, unended: bool) -> pa.RecordBatch:
        n = len(texts)
        flags = [pa.array([top] + [False] * (n - 1)), pa.array([unended] * n)]
        columns = [pa.array([value] * n, pa.int64()) for value in split]
        return pa.RecordBatch.from_arrays([*columns, *flags, pa.array(texts, pa.string())], ["file", "block", "top", "unended", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, inside, started, first, held = None, False, False, True, []
        for batch in batches:
            for split, rows in _runs(batch):
                if split != now:
                    if held:
                        yield rows_of(now, ["\n".join(held)], first and now[1] == 0, True)
                    now, inside, first, held = split, rows.column("inside")[0].as_py(), True, []
                    started = not inside
                if heads and started:
                    continue
                after = _ends(rows, inside)
                starts = np.flatnonzero(~np.r_[inside, after[:-1]])
                inside = bool(after[-1])
                texts = rows.column("text").to_pylist()
                lead = starts[0] if len(starts) else len(texts)
                if heads or started:
                    held += texts[:lead]
                closed = len(starts) > 0 or not inside
                if heads:
                    if closed:
                        yield rows_of(split, ["\n".join(held)], False, False)
                        started, held = True, []
                    continue
                records = ["\n".join(held)] if held and closed else []
                held = [] if closed else held
                started = started or closed
                stops = np.r_[starts[1:], len(texts)][: len(starts)]
                records += [texts[a] if b - a == 1 else "\n".join(texts[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
                if inside and len(starts):
                    records.pop()
                    held = texts[starts[-1] :]
                if records:
                    yield rows_of(split, records, first and split[1] == 0, False)
                    first = False
        if held:
            yield rows_of(now, ["\n".join(held)], first and now[1] == 0, True)

    return cut


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files at ``path`` in order, as ``text``; ``top`` marks the first of each file.

    Every split of a file is read by a task of its own and no line is shuffled. Only
    a record that goes on in the next split is put together afterwards.
    """
    text = F.col("text")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text")
    )
    lines = lines.withColumns({"end0": ends_inside(text), "end1": ends_inside(F.concat(F.lit('"'), text))})
    splits = lines.drop("text").mapInArrow(_follow_splits, "file long, block long, end0 boolean, end1 boolean")
    checkpoint_root(spark)
    splits = _follow(splits, ["file"], "block").select("file", "block", F.col("before0").alias("inside")).checkpoint(eager=True)
    placed = lines.join(F.broadcast(splits), ["file", "block"])
    schema = "file long, block long, top boolean, unended boolean, text string"
    records = placed.mapInArrow(_cut(heads=False), schema)
    if splits.where("inside").isEmpty():
        return records.select("top", "text")
    heads = placed.where("inside").mapInArrow(_cut(heads=True), schema).select("file", "block", "unended", "text")
    rows = splits.join(heads, ["file", "block"], "left")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opener = F.last(F.when(~F.coalesce("unended", F.lit(False)), F.col("block")), ignorenulls=True).over(before)
    parts = rows.withColumn("opener", opener).where("inside").groupBy("file", F.col("opener").alias("block"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "text")))
    rest = parts.agg(F.concat_ws("\n", F.transform(in_order, lambda part: part["text"])).alias("rest")).withColumn("unended", F.lit(True))
    joined = records.join(F.broadcast(rest), ["file", "block", "unended"], "left")
    return joined.select("top", F.concat_ws("\n", "text", "rest").alias("text"))


def ends_inside(text: Column) -> Column:
    """Whether text that starts outside quotes ends inside a quoted field."""
    return F.contains(text, F.lit('"')) & text.rlike(_ENDS_INSIDE)


def is_blank(text: Column) -> Column:
    """Whether a record has nothing but spaces and tabs, which readers skip."""
    return text.rlike(r"\A[ \t]*+\z")


def fields_of(text: Column) -> Column:
    """The record's fields as an array of text, unquoted, missing values as null."""

    def value(raw: Column) -> Column:
        inner = F.replace(F.regexp_extract(raw, _PARTS, 1), F.lit('""'), F.lit('"'))
        plain = F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, _PARTS, 2))).otherwise(raw)
        return F.when(~plain.isin(*NULL_TOKENS), plain)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)), value)
