"""Reading transaction CSV files: null tokens, quotes, padding, errors."""

from __future__ import annotations

import csv
import os
import random

import pytest

from ledger_audit.sources.transactions import read_transactions

HEADER = "invoice_id,vendor,amount,date,description\n"


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_tokens_quotes_blank_lines_and_padding(spark, scratch):
    # made-up ledger rows for the test
    path = write(
        scratch,
        "good.csv",
        HEADER
        + '1,"a ""b"", c",10.5,2025-01-01,x\n'
        + "\n"
        + '2, Spaced ,NA,2025-01-02,"two\nlines"\n'
        + "3,#N/A,-1,05/03/2025\n"
        + "4,null,n/a,<NA>,None\n",
    )
    rows = [tuple(r) for r in read_transactions(spark, path).orderBy("invoice_id").collect()]
    assert rows == [
        (1, 'a "b", c', 10.5, "2025-01-01", "x"),
        (2, " Spaced ", None, "2025-01-02", "two\nlines"),
        (3, None, -1.0, "05/03/2025", None),
        (4, None, None, None, None),
    ]


# Made-up records that no file may hold.
BROKEN = {
    "more fields": "1,A,1.0,2025-01-01,x,EXTRA\n",
    "amount is not a number": "1,A,2.5x,2025-01-01,x\n",
    "invoice_id is not a number": "1.5,A,2.5,2025-01-01,x\n",
    "never ends": '1,A,2.5,2025-01-01,"x\n2,B,1,2025-01-01,y\n',
}
USES = {
    "count": lambda df: df.count(),
    "one column": lambda df: df.select("vendor").collect(),
    "another row": lambda df: df.where("vendor = 'none'").collect(),
    "null rows": lambda df: df.where("description is null").select("date").collect(),
}


@pytest.mark.parametrize("reason", BROKEN)
def test_broken_records_stop_every_query(spark, scratch, reason):
    path = write(scratch, f"{len(reason)}.csv", HEADER + "7,B,1,2025-01-01,y\n" + BROKEN[reason])
    for use in USES.values():
        with pytest.raises(Exception, match=reason):
            use(read_transactions(spark, path))


def test_another_header_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "headers")
    os.makedirs(folder)
    write(folder, "a.csv", HEADER + "1,A,1.0,2025-01-01,x\n")
    write(folder, "b.csv", "id,vendor,amount,date,description\n1,A,1.0,2025-01-01,x\n")
    with pytest.raises(Exception, match="another header"):
        read_transactions(spark, folder).count()


def test_one_file_in_many_splits(spark, scratch):
    """Splits that start inside quoted fields give the records that Python's csv module reads."""
    draw = random.Random(6)
    text = lambda: "".join(draw.choices(['"', ",", "\n", "\r\n", "a", "b ", "\u20ac"], k=draw.randrange(40)))
    rows = [(i, text() or None, float(i), None, text() or None) for i in range(3000)]
    path = os.path.join(scratch, "splits.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator="\r\n").writerows([HEADER.strip().split(","), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert sorted(map(tuple, read_transactions(spark, path).collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_file_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_transactions(spark, os.path.join(scratch, "no-such.csv"))
