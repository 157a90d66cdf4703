"""Vectorised word and shingle hashes over Arrow batches of texts.

A batch is cut into chunks of half a megabyte; inside a chunk every word gets a
64-bit hash from one running sum over its bytes, so no Python code runs per word.
Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256).astype(np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * CHUNK_BYTES:
            _powers[int(base)] = table
    return table[:n]


@dataclass
class Words:
    """Words of a run of documents: byte spans, hashes, and each document's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # document d owns the words bounds[d] : bounds[d + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary array into runs of documents of about ``limit`` bytes.

    Yields the first and the past-the-last document, their bytes, and the byte
    offsets of the documents.  A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of documents that lie one after another in ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_LOWER if lower else _BYTE
    # Very long documents are summed piece by piece, cut between words.
    k = 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + 2 * CHUNK_BYTES, "right")))
        low, high = starts[k], ends[stop - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _power_table(BASE, high - low), out=sums[1:])
        span = slice(k, stop)
        hashes[span] = (sums[ends[span] - low] - sums[starts[span] - low]) * _power_table(BASE_INVERSE, high - low)[starts[span] - low]
        k = stop
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the document each belongs to.

    A document with fewer words gives its whole sequence as one shingle, one
    without words gives none.  Repeated shingles are kept.
    """
    counts = words.counts
    doc = np.repeat(np.arange(len(counts)), counts)
    n = len(words.hashes) - width + 1
    out, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        inside = doc[:n] == doc[width - 1 :]
        total = np.zeros(n, np.uint64)
        for k in range(width):
            total = total * BASE + words.hashes[k : k + n]
        out, owner = mix(total[inside]), doc[:n][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.full(len(short), 1, np.uint64) + counts[short].astype(np.uint64)
        for k in range(width - 1):
            more = counts[short] > k
            at = words.bounds[short[more]] + k
            whole[more] = whole[more] * BASE + words.hashes[at]
        out, owner = np.concatenate([out, mix(~whole)]), np.concatenate([owner, short])
    return out, owner


def distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, hash) pairs, ordered by document and hash."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], owner[keep]
