"""Benchmark decontamination by spaced-seed hashing.

Each mask looks at a window of words and ignores some of its positions, so a window
still matches after words there were replaced.  The hashes of all benchmark windows
are joined with those of all documents.  A match fixes how document and benchmark
item lie to each other; around it, word by word, the longest stretch that agrees but
for single substitutions is measured.  It counts as an overlap from ``MIN_MATCHED``
equal words on, or from four fifths of a shorter item.

Case is ignored for A to Z.  Benchmark items with fewer words than a window are too
short to tell from ordinary text and are not searched for, and neither are null or
empty ones.  Null and empty documents have no overlaps.  Repeated rows of a document
or an item give their overlaps once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.slots import BITS, bitmap, only_wanted
from forecourt.llm.storage import keep
from forecourt.llm.text_hash import BASE, Words, chunks, hash_words, mix

MASKS = ("1110110000", "1100101011", "1010011101", "0111001110")
SPAN = 10
MIN_MATCHED = 13
SUBSTITUTION_COST = 2


def window_hashes(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of ``SPAN`` words under a mask, and the place of its first word."""
    n = len(words.hashes) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, int(mask, 2), np.uint64)
    for k, looked_at in enumerate(mask):
        if looked_at == "1":
            total = total * BASE + words.hashes[k : k + n]
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    inside = np.flatnonzero(doc[:n] == doc[SPAN - 1 :])
    return mix(total[inside]), inside


def slots_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the bitmap for each hash."""
    low = np.uint64((1 << BITS) - 1)
    return hashes & low, hashes >> np.uint64(64 - BITS)


def windows(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """``id``, ``hash`` and ``position`` of the windows of texts (columns: id, text).

    With a bitmap, only those are given whose hash may be in the set it stands for.
    """
    packed = None if bits is None else texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if packed is None else np.unpackbits(packed.value).view(bool)
        for batch in batches:
            for first, _, data, offsets in chunks(batch.column(1)):
                words = hash_words(data, offsets)
                for mask in MASKS:
                    hashes, at = window_hashes(words, mask)
                    if known is not None:
                        one, two = slots_of(hashes)
                        found = np.flatnonzero(known[one])
                        found = found[known[two[found]]]
                        hashes, at = hashes[found], at[found]
                    doc = np.searchsorted(words.bounds, at, "right") - 1
                    columns = [batch.column(0).take(pa.array(first + doc)), pa.array(hashes.view(np.int64)), pa.array(at - words.bounds[doc])]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "hash", "position"])

    rows = texts.toDF("id", "text").select("id", F.col("text").cast("binary")).filter("id is not null")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, hash long, position long")


def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and, for each, the hashes of its text's words, 8 bytes each."""
    for batch in batches:
        for first, last, data, offsets in chunks(batch.column(1)):
            words = hash_words(data, offsets)
            cells = [words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(cells, pa.binary())], [batch.schema.names[0], "words"])


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Bounds of the stretch with the most equal words, less ``SUBSTITUTION_COST`` for each other one."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -SUBSTITUTION_COST))])
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    return int(np.argmin(sums[: end + 1])), end


def verified(alignments: DataFrame) -> DataFrame:
    """Overlaps of the aligned texts (columns: doc_id, item_id, shift, item_words, words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "item_id", "doc_start", "doc_end", "item_start", "matched"]
        for batch in batches:
            out = []
            for k, (shift, item, doc) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)), strict=True)):
                item, doc = np.frombuffer(item, np.uint64), np.frombuffer(doc, np.uint64)
                first = max(0, -shift)  # of the item's words, the first that lies in the document
                last = min(len(item), len(doc) - shift)
                equal = item[first:last] == doc[first + shift : last + shift]
                start, end = best_stretch(equal)
                matched = int(equal[start:end].sum())
                if matched >= min(MIN_MATCHED, -(-4 * len(item) // 5)):
                    out.append((k, first + start + shift, first + end + shift, first + start, matched))
            rows = pa.array([x[0] for x in out], pa.int64())
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array([x[c] for x in out], pa.int64()) for c in range(1, 5))]
            yield pa.RecordBatch.from_arrays(columns, names)

    ids = ", ".join(f"{c} {alignments.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))
    return alignments.mapInArrow(run, f"{ids}, doc_start long, doc_end long, item_start long, matched long")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items.

    One row for each stretch: ``doc_id``, ``item_id``, the words ``doc_start`` to
    ``doc_end`` (exclusive) of the document, ``item_start`` and the number ``matched``.
    """
    items = benchmark.select("item_id", "text").dropna().dropDuplicates(["item_id"])
    seeds = keep(windows(items).withColumnsRenamed({"id": "item_id", "position": "item_position"}), "benchmark-windows")
    low = F.col("hash").bitwiseAND((1 << BITS) - 1)
    bits = bitmap(seeds.select(F.explode(F.array(low, F.shiftrightunsigned("hash", 64 - BITS)))))
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    hits = windows(texts, bits).join(seeds, "hash")
    aligned = keep(hits.select(F.col("id").alias("doc_id"), "item_id", (F.col("position") - F.col("item_position")).alias("shift")).distinct(), "alignments")
    kind = {name: df.schema[name].dataType.simpleString() for df, name in ((texts, "doc_id"), (items, "item_id"))}
    words = only_wanted(texts, aligned.select("doc_id").distinct(), word_rows, f"doc_id {kind['doc_id']}, words binary").dropDuplicates(["doc_id"])
    items = items.withColumn("text", F.col("text").cast("binary")).mapInArrow(word_rows, f"item_id {kind['item_id']}, words binary").withColumnRenamed("words", "item_words")
    return verified(aligned.join(items, "item_id").join(words, "doc_id").select("doc_id", "item_id", "shift", "item_words", "words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any overlap with a benchmark item, with all their columns."""
    found = keep(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated-documents")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
