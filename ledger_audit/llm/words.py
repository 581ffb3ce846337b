"""Words of many texts at once: slices of batches, word codes and shingles."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)
#: White space to str.split() that is part of a word here.
OTHER_SPACES = ["\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", *map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def give_back_memory() -> None:
    """Returns freed memory to the system; a worker process would keep it, also while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of rows whose ``text`` holds about ``chars`` characters, or one longer text; null reads as empty."""
    for batch in batches:
        column = batch.column("text")
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + chars, side="right")))
            yield batch.slice(start, stop - start), [t or "" for t in column.slice(start, stop - start).to_pylist()]
            start = stop
            give_back_memory()
        del batch, column
    give_back_memory()


class Tokens(NamedTuple):
    """Words of some texts in a row: the distinct words, each word's place among them, words per text."""

    words: list[str]
    at: np.ndarray
    counts: np.ndarray


def split_words(texts: list[str]) -> Tokens:
    """Words parted by ASCII white space only."""
    split = [WORD.findall(t) if any(c in t for c in OTHER_SPACES) else t.split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    places = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    at = np.fromiter(map(places.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
    return Tokens(list(places), at, counts)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> SHIFT)) * MIX
    codes = (codes ^ (codes >> SHIFT)) * MIX
    return codes ^ (codes >> SHIFT)


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64), lengths


def word_codes(words: list[str]) -> np.ndarray:
    """A 64-bit code of each (non-empty) word."""
    if not words:
        return np.zeros(0, np.uint64)
    points, lengths = characters(words)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(points)) - np.repeat(starts, lengths)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(points * BASE + place), starts) + lengths.astype(np.uint64))


def shingles(codes: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Distinct codes of every ``size`` words in a row, by text; a shorter text is one shingle, an empty one none."""
    ends = np.cumsum(counts)
    rolled = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * BASE + codes[i : i + len(rolled)]
    rolled = mixed(rolled)
    found = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= size:
            found.append(np.unique(rolled[end - n : end - size + 1]))
        else:
            short = np.full(min(n, 1), n, np.uint64)
            for i in range(end - n, end):
                short = short * BASE + codes[i : i + 1]
            found.append(short)
    return found
