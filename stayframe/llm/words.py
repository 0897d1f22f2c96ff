"""Words of whole Arrow text columns as flat NumPy arrays.

Texts are read as UTF-8 bytes in slices of bounded size, so that a task needs a fixed
amount of memory besides its longest text. A word is identified by a 64-bit hash of its
bytes, taken for all words of a slice at once from prefix sums of a polynomial.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, unless one text alone is longer.
SLICE_BYTES = 1 << 19
BLANKS = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of some texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray  # bytes of the texts, after the byte table
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    first: np.ndarray


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def in_pieces(batches: Iterator[pa.RecordBatch], texts_of: Callable[[pa.RecordBatch], pa.Array], most_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with at most most_rows rows and SLICE_BYTES of text, or one longer text, so that results stay small."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts_of(batch)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = int(ends[at - 1]) if at else 0
            to = min(at + most_rows, max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right"))))
            yield batch.slice(at, to - at)
            at = to


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes that is_word marks, never across two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins, stops = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges - 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def blank_separated(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Words between blanks (space, tab to carriage return), with A-Z lower-cased on request."""
    is_word = np.ones(256, bool)
    is_word[list(BLANKS)] = False
    return split_words(lower_table()[data] if lower else data, offsets, is_word)


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes in every task."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers_of(_BASE_INVERSE, n + 1)[words.starts])


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes; the run at i covers i to i + n - 1."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out + np.uint64(n))
