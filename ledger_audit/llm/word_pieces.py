"""Token ids of whole texts, cut into windows, by a BPE tokenizer file.

Byte-pair merges never cross white space, so a text's ids are those of its
space-separated chunks in order. Every worker keeps the ids of chunks it has
seen; new ones are encoded together, which is several times faster than encoding
texts one by one and gives the same ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledger_audit.llm.words import split_words, text_slices, word_codes

SLICE_CHARS = 1_000_000
#: Chunks a worker keeps, some 100 MB with the arrays made while the table grows.
KNOWN_CHUNKS = 1_000_000
#: Strings handed to the tokenizer at once; its results take far more memory than the ids kept.
CALL_STRINGS = 400
MARKS = ",."


class ChunkEncoder:
    """Encodes texts through a table of known chunks.

    The table is a few flat arrays: sorted 64-bit codes of chunks, and for each
    the unit whose ids it has, times four, plus one or two for a comma or stop
    that follows. A full table is emptied; frequent chunks are soon back in it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.mark_ids = np.array([0, *self._encode(list(MARKS))[0]], dtype=np.uint32)
        self.forget()

    def forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.values = np.zeros(0, np.int64)
        self.ids = np.zeros(1, np.uint32)
        self.lengths = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and how many each has."""
        ids, lengths = [], []
        for i in range(0, len(chunks), CALL_STRINGS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks[i : i + CALL_STRINGS], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            lengths.extend(map(len, found))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of alphabetic words, many to a call; each ends at its word-closing id."""
        joined = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
        ids, _ = self._encode(joined)
        return ids, np.diff(np.flatnonzero(self.closes_word[ids]), prepend=-1)

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Values of known codes, -1 for others."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], -1)

    def _add(self, codes: np.ndarray, values: np.ndarray) -> None:
        codes, first = np.unique(codes, return_index=True)
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.values = np.insert(self.values, at, values[first])

    def _add_units(self, units: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._add(word_codes(units), np.arange(len(self.lengths), len(self.lengths) + len(units)) * 4)
        self.starts = np.concatenate([self.starts, len(self.ids) - 1 + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids[:-1], ids, np.zeros(1, np.uint32)])
        self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])

    def learn(self, chunks: list[str]) -> None:
        """Adds new chunks; an alphabetic one, lower-cased and without a comma or stop after it, is the unit."""
        marked, words, marks, others = [], [], [], []
        for chunk in chunks:
            mark = MARKS.find(chunk[-1]) + 1
            word = chunk[:-1] if mark else chunk
            if word.isalpha() and (word.isascii() or (max(word) < "ƀ" and "İ" not in word)):
                marked.append(chunk)
                words.append(word.lower())
                marks.append(mark)
            else:
                others.append(chunk)
        if others:
            self._add_units(others, *self._encode(others))
        if words:
            codes = word_codes(words)
            new = list({words[i] for i in np.flatnonzero(self._find(codes) < 0)})
            if new:
                self._add_units(new, *self._encode_words(new))
            chunk_codes = word_codes(marked)
            own = chunk_codes != codes
            self._add(chunk_codes[own], (self._find(codes) + np.array(marks))[own])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self.codes) > KNOWN_CHUNKS:
            self.forget()
        tokens = split_words(texts)
        if not len(tokens.at):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        codes = word_codes(tokens.words)
        found = self._find(codes)
        if (found < 0).any():
            self.learn([tokens.words[i] for i in np.flatnonzero(found < 0)])
            found = self._find(codes)
        at = found[tokens.at]
        unit, mark = at >> 2, at & 3
        lengths = self.lengths[unit] + (mark > 0)
        ends = np.cumsum(lengths, dtype=np.int64)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[unit] - (ends - lengths), lengths)]
        ids[ends[mark > 0] - 1] = self.mark_ids[mark[mark > 0]]
        edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(tokens.counts)))]
        return ids, np.diff(edges)


_ENCODERS: dict[str, ChunkEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut at multiples of ``window``.

    What follows the last full window is cut once more when it is longer than half
    a window, so that no two pieces are too long to share one.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit, packed),
    ``ids_crc32``. A null or empty text is the single id ``end_id``.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = ChunkEncoder(tokenizer_file)
        encoder = _ENCODERS[tokenizer_file]
        for rows, texts in text_slices(batches, SLICE_CHARS):
            ids, counts = encoder.encode(texts)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            totals = counts + 1
            full, half = totals // window, window // 2
            pieces = full + (totals % window > 0) + (totals % window > half)
            row = np.repeat(np.arange(len(totals)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            edge = lambda i: np.minimum(i * window, full[row] * window + (i - full[row]) * half)
            start = edge(nth)
            length = np.minimum(edge(nth + 1), totals[row]) - start
            begin = (np.cumsum(totals) - totals)[row] + start
            crc = np.fromiter((zlib.crc32(ids[b : b + n]) for b, n in zip(begin.tolist(), length.tolist())), np.int64, len(row))
            # The pieces lie in a row, so their ids are handed over as they are. Arrow never lets go of memoryviews in a list.
            edges = pa.py_buffer(np.append(4 * begin, 4 * len(ids)).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, edges, pa.py_buffer(ids)])
            columns = [rows.column("doc_id").take(pa.array(row)), start, length, totals[row], packed, crc]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)
