"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from a list of texts (or of (text, lang, source)), numbered from 0."""

    def build(rows, **extra):
        full = [r if isinstance(r, tuple) else (r, "en", "web") for r in rows]
        table = spark.createDataFrame(
            [(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(full)], DOCUMENTS
        )
        return table.withColumns(extra) if extra else table

    return build
