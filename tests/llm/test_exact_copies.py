"""Exact copies against a dictionary of texts, with overfull buckets and odd rows."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from ledger_audit.llm import exact_copies


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {
        (i, max(g), len(g), i == max(g), sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


def test_marks_every_copy(documents):
    texts = ["a b", "a  b", "a b", None, "", "A b", "ü", "ü", "x" * 200_000, "x" * 200_000, "x" * 199_999]
    texts += ["hot copy"] * 60 + [f"text {i}" for i in range(90)]
    docs = documents(texts, key=F.lit("clash"), bucket=F.lit(1), **{"a.b": F.lit(2)})
    marked = exact_copies.mark_copies(docs, capacity=8)
    rows = {tuple(r) for r in marked.drop("bucket").collect()}
    assert rows == expected(texts)
    loads = marked.where("kept").groupBy("bucket").count().agg(F.max("count")).first()[0]
    assert loads <= 8
    assert marked.select("bucket").distinct().count() > 10


def test_drop_keeps_columns_and_one_row_per_text(documents):
    docs = documents(["one", "two", "one", None, ""], **{"cost.center": F.lit(1)})
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4]


def test_empty_table(documents):
    assert exact_copies.mark_copies(documents([])).count() == 0
    assert exact_copies.drop_copies(documents([])).count() == 0
