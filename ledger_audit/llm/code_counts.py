"""Counting 64-bit codes over a whole corpus in packed form.

Rows that each hold thousands of codes move far less data than a row per code. A
block of texts deals its codes, in order, to parts by their value; one task adds
up a part over all blocks and answers with a total for every code it was sent.
Each block sends a code once, so a code that is everywhere costs no more than one
entry a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledger_audit.llm.words import give_back_memory

PACKED = "block long, part long, codes binary, uses binary"
CODES_IN_A_PART = 1_000_000


def pack(block: int, codes: np.ndarray, uses: np.ndarray, parts: int) -> list[dict]:
    """Rows of :data:`PACKED` for sorted, distinct codes; parts are ranges of codes."""
    part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    return [
        {"block": block, "part": p, "codes": codes[a:b].tobytes(), "uses": uses[a:b].astype(np.int64).tobytes()}
        for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()))
        if b > a
    ]


def totals(packed: DataFrame) -> DataFrame:
    """``block``, ``part``, ``totals`` (64-bit, one per code sent) and ``known``, the part's codes in use."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint64)
        uses = np.frombuffer(b"".join(rows["uses"]), np.int64)
        distinct, place = np.unique(codes, return_inverse=True)
        del codes
        total = np.bincount(place, uses, len(distinct)).astype(np.int64)
        ends = np.cumsum(rows["codes"].map(len).to_numpy() // 8)
        answers = [a.tobytes() for a in np.split(total[place], ends[:-1])]
        del uses, distinct, place
        give_back_memory()
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": answers, "known": int((total > 0).sum())})

    return packed.groupBy("part").applyInPandas(add, "block long, part long, totals binary, known long")
