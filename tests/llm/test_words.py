"""Slices of texts that workers handle one after another."""

import pyarrow as pa

from ledger_audit.llm import words


def test_memory_is_given_back_after_every_slice(monkeypatch):
    given = []
    monkeypatch.setattr(words, "give_back_memory", lambda: given.append(1))
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 25, "c"]})
    before = []
    for rows, some in words.text_slices(iter([batch]), 12):
        before.append((len(given), some))
    assert before == [(0, ["a" * 10, ""]), (1, ["b" * 25]), (2, ["c"])]
