"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as their UTF-8 bytes. A word is a run of bytes other than
ASCII white space, and never crosses a row. Work goes on in slices of a few
megabytes, so that a task's memory doesn't depend on how many rows or how long
texts its input has (one longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: An odd number with well mixed bits (2^64 divided by the golden ratio).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
LOWER_CODES = BYTE_CODES[LOWER]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """GOLDEN and its inverse, to the powers 0 to n - 1 modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, x)]) for x in (GOLDEN, INVERSE))
    return _powers[0][:n], _powers[1][:n]


class Texts(NamedTuple):
    """Bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in reading order: first byte, end, and first word of each text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut batches into slices of about `size` bytes of text; null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            rows = batch.slice(a, b - a)
            texts = pc.fill_null(rows.column(column), "").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            raw = texts.buffers()[2]
            data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
            yield Texts(rows, data, offsets - offsets[0])


def words(texts: Texts) -> Words:
    """The words of a slice."""
    return runs(texts, ~WHITE)


def runs(texts: Texts, kind: np.ndarray) -> Words:
    """The longest runs of the bytes for which the 256-row table `kind` is true."""
    n = len(texts.data)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = kind[texts.data]
    edge = np.diff(inside)
    start, end = edge[:-1] == 1, edge == -1
    joined = texts.offsets[1:-1]
    joined = joined[(joined > 0) & (joined < n)]
    joined = joined[(inside[joined] == 1) & (inside[joined + 1] == 1)]
    start[joined] = end[joined] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    return Words(start, end, np.searchsorted(start, texts.offsets))


def prefix_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running polynomial hash; span_hash() takes any span's hash from it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, the same for equal bytes wherever they lie."""
    return mix((running[end] - running[start]) * powers(len(running))[1][start] + (end - start).astype(np.uint64))


def word_hashes(texts: Texts, found: Words, codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """A hash for each word, by default without regard to the case of A-Z."""
    return span_hash(prefix_hash(texts.data, codes), found.start, found.end)


def in_turn(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of ranges one after another: starts[i], starts[i] + 1, ..."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
