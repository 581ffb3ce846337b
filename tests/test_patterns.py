"""Look-alike vendor names against all pairs, and the laws of the money sample."""

from __future__ import annotations

import itertools
import random

from ledger_audit import operators as ops
from ledger_audit.plans import jobs
from tests.conftest import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lookalikes_equal_all_pairs(spark):
    # made-up vendor names for the test
    draw = random.Random(1)
    names = ["Straße", "STRASSE", " strasse ", "a", "", "  ", None, "ACME", "ACMÉ", "A.C.M.E", "日本商事", "日本商社"]
    names += ["".join(draw.choices("abé ", k=draw.randint(1, 7))) for _ in range(150)]
    rows = [(i % 170, name) for i, name in enumerate(names * 2)]
    found = ops.lookalike_vendors(spark.createDataFrame(rows, "invoice_id long, vendor string")).collect()
    invoices = {}
    for number, name in rows:
        if name and name.strip(" "):
            invoices.setdefault(name.strip(" ").upper(), set()).add(number)
    wanted = {
        (a, b, distance(a, b), len(invoices[a]), len(invoices[b]))
        for a, b in itertools.combinations(sorted(invoices), 2)
        if distance(a, b) <= 2
    }
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_sample_draws_every_large_invoice(spark):
    ledger = jobs.invoices_table(spark, data_dir("sf0.001"))
    drawn = ops.audit_sample(ledger, 40)
    assert drawn.agg({"hits": "sum"}).first()[0] == 40
    assert ops.audit_sample(ledger.where("amount < 0")).count() == 0
