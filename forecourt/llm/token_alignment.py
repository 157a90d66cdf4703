"""Which tokens of two tokenizers stand for the same text, and how often across a corpus.

Both tokenizers cut a text, with a space before it, into tokens of known bytes.  Where two
tokens end at the same byte the text is cut into *groups*: the shortest runs of tokens that
cover the same bytes.  The two tokens that end a group are *linked*.

The index is inverted: for each pair of linked ids and each chunk of documents it holds
bitmaps of the documents with such links.  Bit k of a document's number of links decides
whether the document is in plane k, so OR-ing the planes counts documents, and summing
2^k times the bits of plane k counts links.  Planes with few documents are stored as a list of
their places.  Chunks hold different documents, so their counts add up.  Each pair's count
then travels back along its postings, which hand every document its scores.

A chunk is a batch of texts of some megabytes, so a task's memory doesn't grow with the
corpus, and a pair that is everywhere has one row for each chunk.

Null and empty texts have no tokens, nor do texts that a tokenizer would give back changed.
The strings of special tokens count as ordinary text.  Rows that repeat a ``doc_id`` are
documents of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.byte_bpe import PATTERN

CHUNK_DOCUMENTS = 1 << 16  # places in a chunk take two bytes
ID_BITS = 21  # a pair holds the first id above so many bits for the second
TEXT_RUN = 1 << 20  # characters that are aligned at once


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabularies of byte-level tokenizers.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabulary:
    """The bytes of all tokens, one after another, and each token's place among them."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        sizes = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def text(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens spell."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - np.cumsum(sizes) + sizes
        return self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` file whose ids follow the order of its merges."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            tokens[k] = token
        self.vocabulary = Vocabulary.of(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {text}") if text else [] for text in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        # Without a piece that goes on after a space, words can be encoded one by one.
        self.by_words = not any(re.search("[^▁]▁", piece) for piece in pieces)
        plain = [piece.replace("▁", " ").encode() for piece in pieces]
        self.vocabulary = Vocabulary.of([bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else plain[k] for k, p in enumerate(pieces)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def shipped_tokenizers(first: str, second: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """The tokenizers whose files the session has sent to the executors."""
    return ByteTokenizer(SparkFiles.get(first)), PieceTokenizer(SparkFiles.get(second))


@dataclass
class Aligned:
    """The tokens of some texts by both tokenizers, and the places of linked tokens."""

    ids: tuple[np.ndarray, np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray]  # text t owns the tokens bounds[t] : bounds[t + 1]
    links: tuple[np.ndarray, np.ndarray]
    same: np.ndarray  # whether both tokenizers give a text back unchanged; if not, it has no tokens


def align(texts: list[str], tokenizers: tuple[ByteTokenizer, PieceTokenizer]) -> Aligned:
    """Tokens and links of texts."""
    wanted = [f" {text}".encode() if text else b"" for text in texts]
    data, sizes = np.frombuffer(b"".join(wanted), np.uint8), np.array([*map(len, wanted)], np.int64)
    same, found = np.ones(len(texts), bool), []
    for tokenizer in tokenizers:
        parts = tokenizer.encode(texts)
        bounds = np.cumsum([0, *map(len, parts)])
        ids = np.fromiter(chain.from_iterable(parts), np.int64, bounds[-1])
        spelt = tokenizer.vocabulary.text(ids)
        ends = np.append(0, np.cumsum(tokenizer.vocabulary.sizes[ids]))[bounds]
        same &= np.diff(ends) == sizes
        if len(spelt) == len(data) and same.all():
            other = np.flatnonzero(spelt != data)
            same[np.searchsorted(ends, other, "right") - 1] = False
        else:
            starts = np.cumsum(sizes) - sizes
            for k in np.flatnonzero(same):
                same[k] = np.array_equal(spelt[ends[k] : ends[k + 1]], data[starts[k] : starts[k] + sizes[k]])
        found.append((ids, np.diff(bounds)))
    ids = [x[np.repeat(same, counts)] for x, counts in found]
    bounds = [np.cumsum(np.append(0, counts * same)) for _, counts in found]
    ends = [np.cumsum(tokenizer.vocabulary.sizes[x]) for tokenizer, x in zip(tokenizers, ids, strict=True)]
    both = np.isin(ends[0], ends[1], assume_unique=True)
    first = np.flatnonzero(both)
    return Aligned((ids[0], ids[1]), (bounds[0], bounds[1]), (first, np.searchsorted(ends[1], ends[0][first])), same)


def decimals(count: int) -> np.ndarray:
    """The digits of the numbers below ``count``, one number a row, with zero bytes before them."""
    width = len(str(max(count - 1, 0)))
    number = np.arange(count)[:, None]
    digits = number // 10 ** np.arange(width - 1, -1, -1)
    shown = (digits > 0) | (np.arange(width) == width - 1)
    return np.where(shown, digits % 10 + ord("0"), 0).astype(np.uint8)


@lru_cache(maxsize=2)
def id_digits(count: int) -> np.ndarray:
    return decimals(count)


def group_texts(found: Aligned) -> pa.Array:
    """The groups of each document as text, such as ``5,17|9;3|2,8``: ids of both tokenizers, group by group."""
    (first, second), links = found.ids, found.links
    digits = id_digits(1 << int(max(first.max(initial=0), second.max(initial=0), 1)).bit_length())
    cells = np.zeros((len(first) + len(second), digits.shape[1] + 1), np.uint8)
    # A group's tokens of the first kind come before those of the second.
    for own, other, ids, mark in ((0, 1, first, "|"), (1, 0, second, ";")):
        group = np.zeros(len(ids) + 1, np.int64)
        group[links[own] + 1] = 1
        group = np.cumsum(group[:-1])
        before = np.append(0, links[0] + 1)[group + 1] if own else np.append(0, links[1] + 1)[group]
        at = np.arange(len(ids)) + before
        cells[at, :-1] = digits[ids]
        cells[at, -1] = ord(",")
        cells[at[links[own]], -1] = ord(mark)
    bounds = found.bounds[0] + found.bounds[1]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    cells[last, -1] = 0
    shown = cells.ravel() > 0
    sizes = np.cumsum(np.append(0, shown.reshape(cells.shape).sum(1)))[bounds]
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(cells.ravel()[shown]))


def pack_planes(pair: np.ndarray, place: np.ndarray, times: np.ndarray, documents: int) -> dict[str, pa.Array]:
    """Postings of a chunk from its distinct (pair, place) and how often each occurs, in order.

    A plane is a bitmap of one bit for each of the chunk's ``documents`` or, if that is
    shorter, the list of the places set, two bytes each.
    """
    new = np.append(True, pair[1:] != pair[:-1])
    row, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    planes = np.frexp(np.maximum.reduceat(times, starts).astype(float))[1].astype(np.int64)
    base = np.cumsum(planes) - planes
    cells = [np.flatnonzero(times >> k & 1) for k in range(int(planes.max()))]
    slot = np.concatenate([base[row[x]] + k for k, x in enumerate(cells)])
    at = np.concatenate([place[x] for x in cells])
    order = np.argsort(slot, kind="stable")
    slot, at = slot[order], at[order]
    count = np.bincount(slot, minlength=planes.sum())
    width = -(-documents // 8)
    size = np.minimum(2 * count, width)
    offset = np.cumsum(np.append(0, size))
    dense = size[slot] == width
    data = np.bincount(offset[slot[dense]] + (at[dense] >> 3), 1 << (at[dense] & 7), int(offset[-1])).astype(np.uint8)
    rank = np.arange(len(slot)) - (np.cumsum(count) - count)[slot]
    to = (offset[slot] + 2 * rank)[~dense]
    data[to], data[to + 1] = at[~dense] & 255, at[~dense] >> 8
    cells = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offset.astype(np.int32)), pa.py_buffer(data)])
    return {
        "pair": pa.array(pair[starts]),
        "planes": pa.ListArray.from_arrays(pa.array(np.append(base, planes.sum()), pa.int32()), cells),
        "documents": pa.array(np.bincount(row)),
        "links": pa.array(np.add.reduceat(times, starts)),
    }


def unpack_planes(planes: pa.Array, documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and the value 2^k of every bit set in lists of planes."""
    count = planes.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    value = 1 << (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    cells = planes.flatten()
    size = np.array(pc.binary_length(cells))
    data = np.frombuffer(b"".join(cells.to_pylist()), np.uint8)
    width = -(-documents // 8)
    dense = np.repeat(size == width, size)
    full, few = np.flatnonzero(size == width), np.flatnonzero(size < width)
    which, place = np.nonzero(np.unpackbits(data[dense].reshape(-1, width), 1, bitorder="little"))
    slot = np.concatenate([full[which], np.repeat(few, size[few] // 2)])
    return row[slot], np.concatenate([place, np.frombuffer(data[~dense].tobytes(), "<u2")]), value[slot]


def split_words(texts: pa.Array, by_words: bool) -> tuple[np.ndarray, pa.Array]:
    """Pieces of texts that can be encoded apart, and the text each belongs to.

    Both tokenizers start a token at a space before a word, so texts are cut there.
    Where a space comes first, last or before white space, a text stays whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, r"^ | ([\t-\r\x{85}\p{Z}]|$)").to_numpy(zero_copy_only=False) | (not by_words)
    words = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
    owner = np.repeat(np.flatnonzero(~whole), words.value_lengths().to_numpy())
    return np.append(owner, np.flatnonzero(whole)), pa.concat_arrays([words.flatten(), texts.filter(pa.array(whole))])


@dataclass
class Pieces:
    """What the documents of a chunk add up from: the aligned tokens of its distinct pieces."""

    counts: np.ndarray  # tokens by the first and by the second tokenizer, and links
    same: np.ndarray
    groups: pa.Array
    pairs: np.ndarray  # of all links, piece by piece

    @classmethod
    def align(cls, pieces: list[str], tokenizers: tuple[ByteTokenizer, PieceTokenizer]) -> Pieces:
        counts, same, groups, pairs = [], [], [], []
        size = np.cumsum([*map(len, pieces)]) // TEXT_RUN
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(pieces)]):
            found = align(pieces[a:b], tokenizers)
            (first, second), links = found.ids, found.links
            counts.append(np.stack([*map(np.diff, found.bounds), np.diff(np.searchsorted(links[0], found.bounds[0]))]))
            same.append(found.same)
            groups.append(group_texts(found))
            pairs.append(first[links[0]] << ID_BITS | second[links[1]])
        return cls(np.concatenate(counts, 1), np.concatenate(same), pa.concat_arrays(groups), np.concatenate(pairs))


def align_chunk(texts: pa.Array, tokenizers: tuple[ByteTokenizer, PieceTokenizer]) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """The columns of the documents of a chunk, and those of its postings."""
    owner, words = split_words(texts, tokenizers[1].by_words)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy()
    pieces = Pieces.align(coded.dictionary.to_pylist(), tokenizers)
    changed = np.bincount(owner[~pieces.same[code]], minlength=len(texts)) > 0
    kept = ~changed[owner] & (pieces.counts[2][code] > 0)
    owner, code = owner[kept], code[kept]
    order = np.argsort(owner, kind="stable")
    owner, code = owner[order], code[order]
    bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    groups = pc.binary_join(pa.ListArray.from_arrays(bounds, pieces.groups.take(pa.array(code))), ";")
    n_a, n_b, links = (pa.array(np.bincount(owner, x[code], len(texts)).astype(np.int64)) for x in pieces.counts)
    documents = {"n_a": n_a, "n_b": n_b, "n_groups": links, "n_links": links, "groups": groups, "place": pa.array(np.arange(len(texts)))}
    times = pieces.counts[2][code]
    at = (np.cumsum(pieces.counts[2]) - pieces.counts[2])[code] - np.cumsum(times) + times
    key = pieces.pairs[np.repeat(at, times) + np.arange(times.sum())] << 16 | np.repeat(owner, times)
    key, times = np.unique(key, return_counts=True)
    return documents, pack_planes(key >> 16, key & 65535, times, len(texts)) if len(key) else {}


def index_pairs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Rows of two kinds, told apart by ``pair``.

    Where it is null, a document: ``doc_id``, its numbers of tokens (``n_a``, ``n_b``),
    groups and links, and the ``groups`` as text.  Else a posting of two linked ids in one
    chunk: its ``planes``, and the number of documents and of links in them.
    """
    for path in (byte_file, piece_file):
        docs.sparkSession.sparkContext.addFile(path)
    names = os.path.basename(byte_file), os.path.basename(piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, chunk = shipped_tokenizers(*names), TaskContext.get().partitionId() << 32
        for whole in batches:
            for start in range(0, len(whole), CHUNK_DOCUMENTS):
                batch = whole.slice(start, CHUNK_DOCUMENTS)
                id_kind = batch.schema.field("doc_id").type
                documents, postings = align_chunk(batch.column("text"), tokenizers)
                yield fill({"doc_id": batch.column("doc_id")} | documents, chunk, len(batch), id_kind)
                if postings:
                    yield fill(postings, chunk, len(batch), id_kind)
                chunk += 1

    longs = ("n_a", "n_b", "n_groups", "n_links", "pair", "documents", "links", "chunk")
    kinds = {name: pa.int64() for name in longs} | {"groups": pa.string(), "planes": pa.list_(pa.binary()), "place": pa.int32(), "chunk_size": pa.int32()}

    def fill(columns: dict[str, pa.Array], chunk: int, size: int, id_kind: pa.DataType) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns |= {"chunk": pa.array(np.full(n, chunk)), "chunk_size": pa.array(np.full(n, size))}
        cells = [columns[name].cast(kind) if name in columns else pa.nulls(n, kind) for name, kind in ({"doc_id": id_kind} | kinds).items()]
        return pa.RecordBatch.from_arrays(cells, ["doc_id", *kinds])

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in longs)}, groups string, planes array<binary>, place int, chunk_size int"
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def pair_counts(index: DataFrame) -> DataFrame:
    """Documents and links of each pair in the whole corpus, and whether it is the ``best`` of its second id."""
    pairs = index.filter("pair is not null").groupBy("pair").agg(F.sum("documents").alias("pair_documents"), F.sum("links").alias("pair_links"))
    # A piece meets no more ids than the other vocabulary has.
    most = F.max("pair_links").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1)))
    return pairs.withColumn("best", F.col("pair_links") == most)


def score_documents(index: DataFrame) -> DataFrame:
    """The documents of an index with ``n_best``, their links whose pair is the best of its
    second id, and ``count_sum``, the corpus-wide counts of their links added up.

    The index is read several times, so it should be stored.
    """
    postings = index.filter("pair is not null").select("pair", "planes", "chunk", "chunk_size")
    postings = postings.join(pair_counts(index), "pair").select("chunk", "chunk_size", "planes", "pair_links", F.col("best").cast("long").alias("best"))

    def score(rows: pa.Table) -> pa.Table:
        size = rows.column("chunk_size")[0].as_py()
        sums = np.zeros((2, size), np.int64)
        for batch in rows.to_batches():
            row, place, value = unpack_planes(batch.column("planes"), size)
            for total, name in zip(sums, ("best", "pair_links"), strict=True):
                np.add.at(total, place, value * batch.column(name).to_numpy()[row])
        chunk = pa.array(np.full(size, rows.column("chunk")[0].as_py()))
        return pa.table({"chunk": chunk, "place": pa.array(np.arange(size), pa.int32()), "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    scores = postings.groupBy("chunk").applyInArrow(score, "chunk long, place int, n_best long, count_sum long")
    documents = index.filter("pair is null").drop("pair", "planes", "documents", "links")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}
    return documents.join(scores, ["chunk", "place"], "left").withColumns(zero).drop("chunk", "place", "chunk_size")
