"""Tables of embeddings made fit for numpy: sound vectors of one length, read batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``v``, the embedding, of every row whose vector can be computed with.

    Vectors that are null, empty, or hold null or non-finite components are left
    out. Shorter vectors are ended with zeros, so that all have one length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(finite & (F.size("embedding") > 0))
    width = F.lit(rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    zeros = F.array_repeat(F.lit(0), width - F.size("embedding")).cast(df.schema["embedding"].dataType)
    return rows.select(*keep, F.concat("embedding", zeros).alias("v"))


def as_matrix(column: pa.Array) -> np.ndarray:
    """One row per list of a column whose lists all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
