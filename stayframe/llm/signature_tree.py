"""Signature trees: find the similar pairs of a block of sets without comparing them all.

Every token that two sets of the block share has one bit. A leaf holds the bitmap and the
size of one set; a node above it holds the OR of its children's bitmaps and the range of
their sizes. The tree is traversed against itself from the root down. A pair of nodes is
dropped as soon as even the largest overlap that its bitmaps and sizes allow is too small.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Bytes of bitmaps compared at once.
CHUNK_BYTES = 1 << 22


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, over the tokens found in at least two of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    bit = np.cumsum(shared) - 1
    keep = shared[token]
    owner, token = owner[keep], bit[token[keep]]
    rows = np.zeros((len(sets), max(1, -(-int(shared.sum()) // 8))), np.uint8)
    np.bitwise_or.at(rows, (owner, token // 8), np.left_shift(1, token % 8).astype(np.uint8))
    return rows


def _overlaps(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    step = max(1, CHUNK_BYTES // bits.shape[1])
    return np.concatenate([np.bitwise_count(bits[a[i : i + step]] & bits[b[i : i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), step)] or [np.zeros(0, np.int64)])


def _possible(most, size_a, size_b, percent):
    """Whether sets of at least these sizes can be similar if they share at most so many tokens."""
    return 100 * most >= percent * (np.maximum(size_a, most) + np.maximum(size_b, most) - most)


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of the sets with 100 * intersection >= percent * union.

    sets are arrays of distinct tokens. Empty sets are similar to nothing.
    """
    kept = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    if len(kept) < 2:
        return kept[:0], kept[:0]
    order = kept[np.lexsort(([int(sets[i].min()) for i in kept], [len(sets[i]) for i in kept]))]
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    levels = [(_bitmaps([sets[i] for i in order]), sizes, sizes)]
    while len(levels[-1][1]) > 1:
        bits, low, high = levels[-1]
        firsts = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, firsts), np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)))
    a = b = np.zeros(1, np.int64)
    for bits, low, high in reversed(levels[:-1]):
        child = np.arange(FANOUT)
        a, b = np.broadcast_arrays(a[:, None, None] * FANOUT + child[:, None], b[:, None, None] * FANOUT + child)
        a, b = a.ravel(), b.ravel()
        inside = (a <= b) & (b < len(low))
        a, b = a[inside], b[inside]
        fits = _possible(np.minimum(high[a], high[b]), low[a], low[b], percent)
        a, b = a[fits], b[fits]
        fits = _possible(np.minimum(_overlaps(bits, a, b), np.minimum(high[a], high[b])), low[a], low[b], percent)
        a, b = a[fits], b[fits]
    a, b = a[a < b], b[a < b]
    i, j = order[a], order[b]
    return np.minimum(i, j), np.maximum(i, j)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item that the links (a, b) reach, itself included."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
