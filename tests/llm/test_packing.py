"""Packed windows: exact ids, gapless offsets and little padding."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledger_audit.llm import packing, word_pieces
from ledger_audit.llm.jobs import tokenizer_path

SYLLABLES = ["an", "the", "ré", "ou", "ing", "Ç", "ß", "st", "7", "x2", "İ", "Σ", "日本", "é"]


def made_up_texts(n, seed=3):
    draw = random.Random(seed)
    ends = [" ", " ", ", ", ". ", "\n", " ", " 's ", "\x1d", "...", "́ "]
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 5))) for _ in range(400)]
    return ["".join(draw.choice(words) + draw.choice(ends) for _ in range(int(draw.lognormvariate(5, 1.2)))) for _ in range(n)]


def test_pieces_hold_the_tokenizers_ids(documents):
    texts = [None, "", " ", "\x1c", "don't I'LL <|endoftext|>", *made_up_texts(120), "word " * 9000]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    rows = word_pieces.token_pieces(documents(texts, start=F.lit(1)), tokenizer_path(), 64).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert r["start"] == len(pieces[r["doc_id"]]) and len(ids) == r["length"]
        pieces[r["doc_id"]] += ids
    for i, text in enumerate(texts):
        assert pieces[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_workers_let_go_of_ids_handed_over(documents, monkeypatch):
    docs = documents([""])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    cut = word_pieces.token_pieces(docs, tokenizer_path())
    batch = pa.RecordBatch.from_pydict({"doc_id": range(20), "text": ["word " * 5000] * 20})
    size = sum(len(ids) for out in cut(iter([batch])) for ids in out.column("ids").to_pylist())
    tracemalloc.start()
    try:
        for _ in range(10):
            assert sum(out.num_rows for out in cut(iter([batch]))) > 20
        assert tracemalloc.get_traced_memory()[0] < size
    finally:
        tracemalloc.stop()


def test_windows_are_gapless_and_nearly_full(spark):
    draw = random.Random(5)
    lengths = [min(2048, int(draw.lognormvariate(6, 1)) + 1) for _ in range(9000)] + [1] * 3000
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    rows = packing.pack_pieces(pieces.withColumn("rank2", F.lit("extra"))).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    windows = defaultdict(list)
    for r in rows:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(windows) * 2048 < 1.01 * sum(lengths) + 2048


def test_texts_longer_than_half_a_window_fill_it(documents):
    draw = random.Random(2)
    for low, high in ((1100, 1300), (1030, 2040)):
        texts = ["the " * draw.randint(low, high) for _ in range(600)]
        pieces = word_pieces.token_pieces(documents(texts), tokenizer_path(), packing.WINDOW)
        rows = packing.pack_pieces(pieces.drop("ids")).collect()
        windows = len({r["sequence_id"] for r in rows})
        assert sum(r["length"] for r in rows) > 0.95 * windows * packing.WINDOW


def test_few_alike_and_no_pieces(spark):
    for lengths in ([], [2048], [1500] * 7, [1] * 5000):
        pieces = spark.createDataFrame([(0, i, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
        rows = packing.pack_pieces(pieces).collect()
        assert len(rows) == len(lengths)
        assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_least_squares_uses_up_a_histogram_it_can_fit():
    shapes = packing.combinations(16)
    fills = np.zeros((17, len(shapes)))
    for column in shapes.T:
        np.add.at(fills, (column, np.arange(len(shapes))), column > 0)
    counts = np.random.default_rng(1).integers(0, 50, len(shapes))
    solved = packing.nonnegative_least_squares(fills, fills @ counts)
    assert solved.min() >= 0
    assert np.allclose(fills @ solved, fills @ counts, atol=1e-6)
