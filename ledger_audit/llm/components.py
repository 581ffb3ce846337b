"""Connected components of an edge table, by alternating star contractions.

Each pass hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows; edges only ever get fewer or point lower, and a few
passes settle long chains. All steps are grouped minima and joins on staged
tables, so hot nodes are pre-aggregated and no component meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.staging import staged


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Neighbours of each ``u`` (larger ones only, or all of its smaller ones and itself) tied to its least."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    tied = edges.join(least.withColumn("least", F.least("u", "least")), "u")
    if larger:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    hung = tied.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v")
    return hung.unionByName(least.select("u", F.col("least").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node with an edge.

    ``edges`` has two integer columns ``u`` and ``v``; loops, repeats and nulls
    are ignored.
    """
    current = staged(edges.where("u <> v").select("u", "v").distinct(), "edges")
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowered = _hang(both, larger=True).distinct()
        current = staged(_hang(lowered, larger=False).distinct(), "edges")
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
