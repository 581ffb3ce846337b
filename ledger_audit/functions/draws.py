"""Reproducible uniform draws keyed by invoice number.

``u(seed, purpose, id)`` is the first 32 bits of the MD5 digest of the UTF-8
text ``"seed:purpose:id"`` read as an unsigned number and divided by 2^32. A
draw depends only on its key, never on partitioning or row order, so a fault
plan is the same on one core or a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(seed: int, purpose: str, key: Column | str) -> Column:
    """Uniform value in [0, 1) for ``key`` under ``seed`` and ``purpose``."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)
