"""The CSV export loader against Python's csv module and hand-made files."""

from __future__ import annotations

import csv
import io
import random
from collections import defaultdict

import pytest

from ledger_audit.sources.csv_records import NULL_TOKENS
from ledger_audit.sources.ledger_exports import HEADER, load_exports
from tests.conftest import data_dir

NUMBER_CHARS = set("0123456789+-.eE")


def brute_force(lines, listed):
    """Rebuild each file as text, parse it with the csv module, apply the rules."""
    files = defaultdict(list)
    for file_id, line_no, line in lines:
        files[file_id].append((line_no, line[:-1] if line.endswith("\r") else line))
    records, rejects = [], {}
    for file_id, rows in files.items():
        rows.sort()
        if rows[0] != (1, HEADER):
            rejects[file_id] = ("bad_header", 1)
            continue
        text = "\n".join(t for _, t in rows)
        starts = []
        line_of_offset = []
        offset = 0
        for line_no, t in rows:
            line_of_offset.append((offset, line_no))
            offset += len(t) + 1
        reader = csv.reader(io.StringIO(text, newline=""), strict=False)
        parsed = []
        for rec in reader:
            starts.append(reader.line_num)
            parsed.append(rec)
        # csv.reader counts physical lines; map record ends back to first lines
        first_lines, blank = [], []
        prev_end = 0
        for end in starts:
            first_lines.append(rows[prev_end][0])
            blank.append(not "".join(t for _, t in rows[prev_end:end]).strip(" \t"))
            prev_end = end
        bad = None
        out = []
        for first, empty, rec in zip(first_lines[1:], blank[1:], parsed[1:]):
            if empty:
                continue
            vals = [None if f in NULL_TOKENS else f for f in rec]
            reason = None
            if len(vals) > 5:
                reason = "surplus_field"
            else:
                vals += [None] * (5 - len(vals))
                if vals[0] is not None:
                    try:
                        int(vals[0])
                    except ValueError:
                        reason = "bad_invoice_id"
                if reason is None and vals[2] is not None:
                    try:
                        float(vals[2])
                        if not set(vals[2].strip().lower()) <= NUMBER_CHARS | set("infty"):
                            raise ValueError
                    except ValueError:
                        reason = "bad_amount"
            if reason and bad is None:
                bad = (reason, first)
            out.append((file_id, first, None if vals[0] is None else int(vals[0]) if not reason else None,
                        vals[1], None if reason or vals[2] is None else float(vals[2]), vals[3], vals[4]))
        if bad:
            rejects[file_id] = bad
        else:
            records += out
    for file_id in listed:
        if file_id not in files:
            rejects[file_id] = ("missing", None)
    return records, rejects


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_loader_matches_csv_module(spark, scale):
    tables = data_dir(scale)
    lines_df = spark.read.parquet(f"{tables}/ledger_lines.parquet")
    manifest = spark.read.parquet(f"{tables}/ledger_files.parquet")
    want_records, want_rejects = brute_force(
        [tuple(r) for r in lines_df.collect()], {r.file_id for r in manifest.collect()}
    )
    got = load_exports(lines_df, manifest, chunk_lines=64)
    got_rejects = {r.file_id: (r.reason, r.line_no) for r in got.rejects.collect()}
    assert got_rejects == want_rejects
    got_records = sorted(tuple(r) for r in got.records.collect())
    assert got_records == sorted(want_records)


def test_quotes_anywhere_match_csv_module(spark):
    """Made-up lines with quotes at any place, closed or not, in chunks of three lines."""
    draw = random.Random(4)
    parts = ['"', '"', ",", "a", " ", "1", '""', "b", 'A 5" pipe']
    line = lambda: "".join(draw.choices(parts, k=draw.randrange(7)))
    start = lambda n: draw.choice([f"{n},A,3.5,2025-01-01,", f'{n},"', ""])
    files = {f: [HEADER, *[start(n) + line() for n in range(draw.randrange(1, 15))]] for f in range(1000)}
    files[2000] = [HEADER, '7,A 5" pipe,3.5,2025-01-01,x', '8,B,1,2025-01-01,"y', 'z"']
    lines = made_up(spark, files)
    want_records, want_rejects = brute_force([tuple(r) for r in lines.collect()], set())
    got = load_exports(lines, chunk_lines=3)
    assert {r.file_id: (r.reason, r.line_no) for r in got.rejects.collect()} == want_rejects
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in got.records.collect()), key=key) == sorted(want_records, key=key)
    assert len(want_records) > 200 and (2000, 2, 7, 'A 5" pipe', 3.5, "2025-01-01", "x") in want_records


def made_up(spark, files):
    """Lines of made-up export files: {file_id: [line, ...]}."""
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def test_quotes_newlines_tokens_and_padding(spark):
    lines = made_up(
        spark,
        {
            1: [
                HEADER + "\r",
                '1,"Acme, Inc.",10.5,2025-01-01,"a ""b"", c"\r',
                '2, Spaced ,NA,2025-01-02,"first\r',
                'second"\r',
                "\r",
                "3,B,-1.0,2025-01-03",
                '"4","NULL","7","2025-02-30",""',
            ]
        },
    )
    got = {r.line_no: tuple(r)[2:] for r in load_exports(lines).records.collect()}
    assert got == {
        2: (1, "Acme, Inc.", 10.5, "2025-01-01", 'a "b", c'),
        3: (2, " Spaced ", None, "2025-01-02", "first\nsecond"),
        6: (3, "B", -1.0, "2025-01-03", None),
        7: (4, None, 7.0, "2025-02-30", None),
    }


def test_broken_files_are_rejected_whole(spark):
    lines = made_up(
        spark,
        {
            1: ["invoice_id,vendor,amount", "1,A,1.0,2025-01-01,x"],
            2: [HEADER, "1,A,1.0,2025-01-01,x", "2,A,1.0,2025-01-01,x,EXTRA", "x,A,zz,2025-01-01,x"],
            3: [HEADER, "1.5,A,1.0,2025-01-01,x"],
            4: [HEADER, "1,A,12,5OO.00,2025-01-01", '2,A,"12,5OO.00",2025-01-01,x'],
            5: [HEADER, "1,A,1.0,2025-01-01,x"],
        },
    )
    manifest = spark.createDataFrame([(5,), (6,), (6,)], "file_id long")
    loaded = load_exports(lines, manifest)
    rejects = {r.file_id: (r.reason, r.line_no) for r in loaded.rejects.collect()}
    assert rejects == {
        1: ("bad_header", 1),
        2: ("surplus_field", 3),
        3: ("bad_invoice_id", 2),
        4: ("bad_amount", 3),
        6: ("missing", None),
    }
    assert [r.file_id for r in loaded.records.collect()] == [5]
