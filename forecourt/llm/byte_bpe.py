"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is cut into pre-tokens by a pattern, and the pairs of each pre-token are
merged lowest rank first, leftmost first.  The queue has one bucket of positions
for every merge rank and a bitmap over the buckets, itself summarised by smaller
bitmaps: find-first-set at each level gives the next rank in constant time.
Tokens form a linked list, and a queued position whose pair has changed since is
stale and skipped.  So a pre-token of n bytes takes O(n log n) time, however long.

A null text is encoded like an empty one: no tokens, and the hash of no bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PRE_TOKENS = 1_500_000  # per worker; about 150 bytes each


class RankQueue:
    """Positions by rank; the lowest rank comes first, within it the leftmost position.

    ``ranks`` holds the rank at each position, or -1.
    """

    def __init__(self, ranks: np.ndarray, size: int) -> None:
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        found, first = np.unique(ranks[order], return_index=True)
        positions, first = order.tolist(), [*first.tolist(), len(order)]
        self.buckets: list[list[int] | None] = [None] * size
        self.levels = [[0] * (size // 64**k + 1) for k in (1, 2, 3)]
        for k, rank in enumerate(found.tolist()):
            self.buckets[rank] = positions[first[k] : first[k + 1]]  # ascending, so already a heap
            self.mark(rank)

    def mark(self, rank: int) -> None:
        for level in self.levels:
            rank, bit = rank >> 6, rank & 63
            level[rank] |= 1 << bit

    def push(self, rank: int, position: int) -> None:
        if bucket := self.buckets[rank]:
            heappush(bucket, position)
        else:
            self.buckets[rank] = [position]
            self.mark(rank)

    def lowest(self) -> int:
        """The lowest rank that has positions, or -1."""
        at = next((k for k, word in enumerate(self.levels[-1]) if word), -1)
        if at >= 0:
            for level in reversed(self.levels):
                at = at << 6 | (level[at] & -level[at]).bit_length() - 1
        return at

    def clear(self, rank: int) -> None:
        """Unmark a rank whose bucket has run empty."""
        for level in self.levels:
            rank, bit = rank >> 6, rank & 63
            level[rank] &= ~(1 << bit)
            if level[rank]:
                break


class ByteBpe:
    """Encoder and decoder for a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.pairs = np.full(1 << 16, -1, np.int64)  # the rank of every pair of bytes
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self.pairs[piece[0] << 8 | piece[1]] = rank
        self.find = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def merge(self, pieces: list[bytes]) -> list[array]:
        """Token ids of each pre-token.  All share one queue, but no pair crosses their borders."""
        data, ranks = b"".join(pieces), self.ranks
        n = len(data)
        begins = np.cumsum([0, *map(len, pieces)])
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        pair = np.full(n, -1, np.int64)
        pair[:-1] = self.pairs[codes[:-1] << 8 | codes[1:]]
        pair[begins[1:] - 1] = -1
        queue = RankQueue(pair, max(self.pieces) + 1)
        border = bytearray(n + 1)
        np.frombuffer(border, np.uint8)[begins] = 1
        pair = pair.tolist()  # the rank of the pair that starts at a token now
        after, before = list(range(1, n + 1)), list(range(-1, n))  # linked list of the tokens' positions
        alive = bytearray(b"\1") * n
        while (rank := queue.lowest()) >= 0:
            bucket = queue.buckets[rank]
            least = rank
            while bucket and least >= rank:
                i = heappop(bucket)
                if pair[i] != rank:
                    continue  # stale: one of the two tokens has been merged since
                middle = after[i]
                end = after[i] = after[middle]
                alive[middle], pair[middle], before[end] = 0, -1, i
                if border[end]:
                    pair[i] = -1
                else:
                    pair[i] = new = ranks.get(data[i : after[end]], -1)
                    if new >= 0:
                        queue.push(new, i)
                        least = min(least, new)
                if not border[i]:
                    left = before[i]
                    pair[left] = new = ranks.get(data[left:end], -1)
                    if new >= 0:
                        queue.push(new, left)
                        least = min(least, new)
            if not bucket:
                queue.clear(rank)
        starts = np.flatnonzero(np.frombuffer(alive, np.uint8))
        first = np.searchsorted(starts, begins).tolist()
        starts = [*starts.tolist(), n]
        ids = array("I", [ranks[data[a:b]] for a, b in pairwise(starts)])
        return [ids[a:b] for a, b in pairwise(first)]

    def encode(self, texts: list[str]) -> list[array]:
        """Token ids of whole texts, as unsigned 32-bit integers."""
        cache, parts = self.cache, [self.find(text) for text in texts]
        new = []
        for part in set(chain.from_iterable(parts)).difference(cache):
            piece = part.encode()
            if (whole := self.ranks.get(piece)) is None:
                new.append((part, piece))
            else:
                cache[part] = array("I", [whole]).tobytes()
        for (part, _), ids in zip(new, self.merge([piece for _, piece in new]) if new else [], strict=True):
            cache[part] = ids.tobytes()
        out = [array("I", b"".join([cache[x] for x in text])) for text in parts]
        if len(cache) > CACHED_PRE_TOKENS:
            cache.clear()
        return out

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def shipped_encoder(name: str) -> ByteBpe:
    """The encoder of a rank file that the session has sent to the executors."""
    return ByteBpe.load(SparkFiles.get(name))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, the token ids of the whole text as little-endian unsigned
    32-bit integers, their number, and the text decoded from them."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shipped_encoder(name)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = coder.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([coder.decode(x) for x in ids], pa.binary())],
                    ["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")


def encoding_digest(encoded: DataFrame) -> DataFrame:
    """Encoded documents with hashes in place of the ids and the decoded text."""
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
