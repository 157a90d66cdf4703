"""Near-duplicate documents: a Jaccard join over the document by n-gram incidence matrix.

A document's row holds its distinct runs of five words.  Two documents link when
their rows overlap in three quarters of their union or more.  The product of the
matrix with its transpose would give all overlaps; the sizes of the rows tell which
of its entries can matter:

1. Equal rows collapse into one, so any number of exact copies counts once.
2. A row with a partner shares three quarters of its n-grams.  In a fixed share of
   the columns, chosen by hash, it lacks no more than it may lack in all, so a count
   over those columns discards rows without partners.
3. Of each row left, the n-grams come rarest first.  Partners share one among the
   first few, and only those columns are multiplied.
4. In each column all rows are first compared with the column's first and last row.
   That joins large groups of near copies into components at a cost that grows with
   their size, not its square.  Then only pairs from different components remain.
5. Overlaps are accumulated in blocks of pairs from the whole rows, and pairs below
   the bound are discarded.

Documents without words have no n-grams and no links; null and empty texts are such.
Repeated rows are exact copies.  N-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.slots import only_wanted
from forecourt.llm.storage import keep
from forecourt.llm.text_hash import chunks, distinct, hash_words, mix, shingles

WIDTH = 5
PERCENT = 75  # of the union
COLUMN_SHARE = 0.4  # of the columns, in the first count


def rows_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of documents: the first one's place, the sorted n-grams of all, and each one's bounds."""
    for first, last, data, offsets in chunks(texts):
        grams, owner = distinct(*shingles(hash_words(data, offsets), WIDTH))
        yield first, grams, np.searchsorted(owner, np.arange(last - first + 1))


def row_hashes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for the whole set of n-grams of each document."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def may_lack() -> Column:
    """How many of its n n-grams a document can miss in a partner."""
    return F.floor(F.col("n") * (100 - PERCENT) / 100)


def row_summaries(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``row_hash`` of the whole set, and ``n_sampled`` n-grams in the shared columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, bounds in rows_of(batch.column(1)):
                n = np.diff(bounds)
                sampled = np.concatenate([[0], np.cumsum(in_sample(grams))])
                row_hash = row_hashes(grams, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n), pa.array(row_hash), pa.array(sampled[bounds[1:]] - sampled[bounds[:-1]])],
                    ["doc_id", "n_shingles", "row_hash", "n_sampled"],
                )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, n_shingles long, row_hash long, n_sampled long")


def in_sample(grams: np.ndarray) -> np.ndarray:
    return mix(grams) < np.uint64(int(COLUMN_SHARE * 2**64))


def sampled_columns(docs: DataFrame) -> DataFrame:
    """``gram`` and ``row_hash`` of every entry in the shared columns; exact copies in a batch count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, grams, bounds in rows_of(batch.column(0)):
                n = np.diff(bounds)
                row_hash = row_hashes(grams, bounds)
                new = np.array([not (h in seen or seen.add(h)) for h in row_hash.tolist()], bool)
                keep_gram = in_sample(grams) & np.repeat(new, n)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)[keep_gram]), pa.array(np.repeat(row_hash, n)[keep_gram])], ["gram", "row_hash"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(run, "gram long, row_hash long")


def shared_entries(columns: DataFrame) -> DataFrame:
    """``row_hash`` once for each of its entries whose column has another row.

    The entries of a column arrive one after another in sorted order and are only
    compared with their neighbours, so a column of any length needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, row, tied = np.zeros(0, np.int64), np.zeros(0, np.int64), False  # the entry that waits for its successor
        for batch in batches:
            gram = np.concatenate([gram, batch.column(0).to_numpy()])
            row = np.concatenate([row, batch.column(1).to_numpy()])
            same = gram[1:] == gram[:-1]
            new = np.concatenate([[True], ~same | (row[1:] != row[:-1])])
            gram, row = gram[new], row[new]
            same = gram[1:] == gram[:-1]
            shared = np.concatenate([[tied], same]) | np.concatenate([same, [False]])
            yield pa.RecordBatch.from_arrays([pa.array(row[:-1][shared[:-1]])], ["row_hash"])
            gram, row, tied = gram[-1:], row[-1:], bool(shared[-1])
        if tied:
            yield pa.RecordBatch.from_arrays([pa.array(row)], ["row_hash"])

    return columns.repartition("gram").sortWithinPartitions("gram", "row_hash").mapInArrow(run, "row_hash long")


def whole_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``grams`` (sorted, 8 bytes each) of the wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, bounds in rows_of(batch.column(1)):
                cells = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(cells)), pa.array(np.diff(bounds)), pa.array(cells, pa.binary())], ["doc_id", "n", "grams"])

    return only_wanted(docs.select("doc_id", F.col("text").cast("binary")), wanted, run, "doc_id long, n long, grams binary").dropDuplicates(["doc_id"])


def entries(rows: DataFrame) -> DataFrame:
    """One row for each n-gram of each document: ``gram``, ``doc_id``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                n = part.column(1).to_numpy()
                grams = np.frombuffer(b"".join(part.column(2).to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.repeat(part.column(0).to_numpy(), n)), pa.array(np.repeat(n, n))], ["gram", "doc_id", "n"])

    return rows.mapInArrow(run, "gram long, doc_id long, n long")


def rare_entries(rows: DataFrame) -> DataFrame:
    """The entries in which every document must meet each of its partners: the rarest n-grams of its row.

    ``room`` is the most that can overlap with a partner that is first met there.
    """
    cells = entries(rows)
    counts = cells.groupBy("gram").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    shared = cells.join(counts, "gram")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("rows", "gram"))
    n_shared = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    # N-grams of one row only come first in that order and are left out here.
    first = shared.withColumns({"place": place, "n_shared": n_shared}).filter(F.col("place") <= may_lack() + 1 - (F.col("n") - F.col("n_shared")))
    return first.select("gram", "doc_id", "n", (F.col("n_shared") - F.col("place") + 1).alias("room"))


def overlaps(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose rows overlap enough, with the overlap and the union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                a, b = (part.column(k).to_pylist() for k in (2, 3))
                sizes = [np.array([len(x) // 8 for x in side], np.int64) for side in (a, b)]
                grams = np.frombuffer(b"".join([*a, *b]), np.uint64)
                pair = np.concatenate([np.repeat(np.arange(len(part)), n) for n in sizes])
                order = np.lexsort((grams, pair))
                grams, pair = grams[order], pair[order]
                both = np.bincount(pair[1:][(grams[1:] == grams[:-1]) & (pair[1:] == pair[:-1])], minlength=len(part))
                union = sizes[0] + sizes[1] - both
                columns = [part.column(0), part.column(1), pa.array(both), pa.array(union)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "overlap", "union"]).filter(pa.array(100 * both >= PERCENT * union))

    left = rows.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    right = rows.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long, overlap long, union long")


def links_between(rows: DataFrame) -> DataFrame:
    """``node``, ``component`` for all documents of ``rows`` that link with another one."""
    columns = keep(rare_entries(rows), "rare-entries")
    ends = columns.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low != high")
    with_end = columns.join(ends, "gram").select("doc_id", F.explode(F.array("low", "high")).alias("end")).filter("doc_id != end")
    pairs = with_end.select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b")).distinct()
    found = keep(overlaps(pairs, rows).select("a", "b"), "first-links")
    groups = connected_components(found).withColumnRenamed("node", "doc_id")

    # What is left: pairs in one column but in different components.  One side is
    # always outside the column's largest component.
    columns = columns.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = columns.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("docs"))
    main = parts.groupBy("gram").agg(F.max_by("component", F.struct("docs", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    mixed = keep(columns.join(main.select("gram", "main"), "gram"), "mixed-columns")
    a = mixed.filter("component != main").select("gram", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "room", "component")))
    b = mixed.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "room", "component", "main")))
    apart = (F.col("component_a") != F.col("component_b")) & ((F.col("component_b") == F.col("main_b")) | (F.col("doc_id_a") < F.col("doc_id_b")))
    near = (100 + PERCENT) * F.least("room_a", "room_b") >= PERCENT * (F.col("n_a") + F.col("n_b"))
    rest = a.join(b, (a["gram"] == b["gram"]) & apart & near).select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    more = overlaps(rest.join(found, ["a", "b"], "left_anti"), rows).select("a", "b")
    return connected_components(found.unionByName(keep(more, "last-links")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included."""
    summary = keep(row_summaries(docs), "row-summaries")
    filled = summary.filter("n_shingles > 0")
    copies = filled.groupBy("row_hash").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("n_sampled").alias("n_sampled"))
    shared = shared_entries(sampled_columns(docs)).groupBy("row_hash").agg(F.count(F.lit(1)).alias("n_shared"))
    enough = F.coalesce("n_shared", F.lit(0)) >= F.col("n_sampled") - may_lack()
    wanted = keep(copies.join(shared, "row_hash", "left").filter(enough & F.col("doc_id").isNotNull()).select("doc_id"), "rows-with-overlap")
    found = links_between(keep(whole_rows(docs, wanted), "whole-rows"))
    first = filled.groupBy("row_hash").agg(F.min("doc_id").alias("node"))
    component = first.join(found, "node", "left").select("row_hash", F.coalesce("component", "node").alias("component_id"))
    empty = summary.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(component, "row_hash").select("doc_id", "n_shingles", "component_id").unionByName(empty)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Of rows with the same id one stays.  Rows without an id all stay, as nothing names them.
    """
    found = keep(near_duplicates(docs), "near-duplicates").filter("doc_id is not null")
    surplus = found.filter("doc_id != component_id").select("doc_id")
    repeated = found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    single = docs.join(keep(surplus.unionByName(repeated).distinct(), "surplus-documents"), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
