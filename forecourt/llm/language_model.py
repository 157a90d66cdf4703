"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is drawn in the restaurant of its context, the whole word before it.  The
restaurants of words that end alike (in the last byte and one of ``SPLIT`` classes of the
two bytes before that) share a parent, those of one last byte share the next, all of
these share the root, and the root draws from an even base over the known words and one
unknown word.  Each table of a restaurant is a customer of its parent, so rare words
borrow from the wider context.

The seating is sampled by Gibbs sweeps.  A sweep takes a word out of a restaurant and
seats its customers again, one by one, given all the rest.  Words are dealt over the
tasks by hash.  What they share, the number of customers and tables of each restaurant,
is brought up to date between sweeps: a task sends its part of each context's numbers to
the task that adds up that context, and gets back the sums it needs.  The predictive
probability of a word is the average over the samples.

The texts become packed blocks: each word's and each context's hash once for some
megabytes of text, and a few bytes for each place where a word stands.  They are stored
once, by ranges of the word's hash, and every sweep reads them again.  It repeats the
earlier sweeps from their seed, so no seating is stored.  A task holds one range, as counts
of distinct word pairs; there are more ranges the more text there is.

Case is ignored for A to Z; the end of a text counts as a word.  A null text is empty:
it has that end only.  Repeated rows are scored, and learned from, each on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import keep, partitions
from forecourt.llm.text_hash import chunks, hash_words, mix

SPLIT = 16
COARSE = 257  # the last byte of the word before; 256 at the start of a text
FINE = COARSE * SPLIT
SHARED = (1, COARSE, FINE)  # restaurants above those of whole words: root, coarse, fine
CLASS_BITS = np.uint64(13)  # of a context's number; the others are the hash of the word
DISCOUNTS = (0.7, 0.7, 0.8, 0.8)  # root, coarse, fine, whole word
STRENGTHS = (5.0, 5.0, 5.0, 5.0)
SWEEPS = 2
BUCKET_BYTES = 16 << 20  # text for each range of words
NO_ID = -(1 << 63)  # stands for a missing doc_id in stored blocks
BLOCK_BYTES = 16 << 20  # text in a block
ONE_BY_ONE = 32  # customers seated in single steps; then the next one at a new table is drawn at once
END = np.uint64(0x656E64)
START = np.uint64(0x7374617274)
BLOCK = "bucket int, block long, hashes binary, counts binary, contexts binary, places binary, docs binary, held_out binary, doc_ids binary, lengths binary"
SUMS = "sweep int, span int, bucket int, customers binary, tables binary"


def contexts_after(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The restaurant for what follows each word: its parent's number in the upper bits, then the word's hash."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    last, two = lower[data[ends - 1]], np.zeros(len(ends), np.uint64)
    for back in (2, 3):
        two = two << np.uint64(8) | np.where(ends - back >= starts, lower[data[np.maximum(ends - back, 0)]], np.uint64(0))
    return in_class(last * np.uint64(SPLIT) + mix(two) % np.uint64(SPLIT), hashes)


def in_class(parent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return parent << (np.uint64(64) - CLASS_BITS) | hashes >> CLASS_BITS


def text_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed blocks of all texts (columns: doc_id, text, held_out), cut by ranges of the words' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_blocks = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column(1), BLOCK_BYTES):
                found = hash_words(data, offsets)
                lengths = found.counts + 1
                words = np.insert(found.hashes, found.bounds[1:], END)
                context = np.insert(contexts_after(data, found.starts, found.ends, found.hashes), found.bounds[:-1], in_class(np.uint64((COARSE - 1) * SPLIT), START))
                order = np.argsort(words, kind="stable")
                words, context = words[order], context[order]
                doc = np.repeat(np.arange(last - first, dtype=np.uint16), lengths)[order]
                begin = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
                hashes, counts = words[begin], np.diff(np.append(begin, len(words))).astype(np.uint32)
                cuts = np.searchsorted(hashes, np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)).tolist() + [len(hashes)]
                place = np.append(begin, len(words))
                held = np.packbits(batch.column(2).slice(first, last - first).to_numpy(zero_copy_only=False).astype(bool)).tobytes()
                ids = pc.fill_null(batch.column(0).slice(first, last - first), NO_ID).to_numpy().astype("<i8").tobytes()
                block, n_blocks = part << 32 | n_blocks, n_blocks + 1
                rows = []
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    named = k == block % buckets  # one of the rows also names the documents
                    span = slice(place[a], place[b])
                    contexts, places = np.unique(context[span], return_inverse=True)
                    places = places.astype(np.uint16 if len(contexts) <= 1 << 16 else np.uint32)
                    # Steps from one place's document to the next are small numbers, which compress well.
                    rows.append((k, block, hashes[a:b].tobytes(), counts[a:b].tobytes(), contexts.tobytes(), places.tobytes(), np.diff(doc[span], prepend=np.uint16(0)).tobytes(), held, ids if named else None, lengths.astype("<i8").tobytes() if named else None))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 8]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], [x.split()[0] for x in BLOCK.split(", ")])

    return docs.mapInArrow(run, BLOCK)


def seat(customers: np.ndarray, pull: np.ndarray, step: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables after seating a word's customers one by one in its restaurants.

    A customer opens a table with weight ``pull + step * tables``, or joins one with
    weight ``seated - discount * tables``.
    """
    tables = np.ones(len(customers))
    some = np.flatnonzero(customers > 1)
    for seated in range(1, ONE_BY_ONE):
        some = some[customers[some] > seated]
        if not len(some):
            return tables
        new = pull[some] + step[some] * tables[some]
        tables[some] += random.random(len(some)) * (new + seated - discount * tables[some]) < new
    some, seated = some[customers[some] > ONE_BY_ONE], np.full(len(customers), float(ONE_BY_ONE))
    while len(some):
        # The chance that nobody of the next ones up to m opens a table falls as a power of m.
        new = pull[some] + step[some] * tables[some]
        shift = (new - 1) / 2 - discount * tables[some]
        with np.errstate(over="ignore"):
            seated[some] = np.ceil((seated[some] + shift) * random.random(len(some)) ** (-1 / new) - shift)
        some = some[seated[some] <= customers[some]]
        tables[some] += 1
    return tables


@dataclass
class Totals:
    """Customers and tables of the restaurants of each level, and the number of known words and of their places."""

    customers: list[np.ndarray]
    tables: list[np.ndarray]
    types: int
    tokens: int

    def pack(self) -> bytes:
        """The shared levels, without the restaurants of whole words."""
        return np.concatenate([*self.customers[:3], *self.tables[:3], [self.types, self.tokens]]).astype("<f8").tobytes()

    @classmethod
    def unpack(cls, total: np.ndarray) -> Totals:
        parts = np.split(total, np.cumsum([*SHARED, *SHARED]))
        return cls(parts[:3], parts[3:6], *(int(x) for x in parts[6]))


def chance(level: int, totals: Totals, base: np.ndarray | float, room: np.ndarray, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The predictive probability of words in restaurants, given that of their parents."""
    d, s = DISCOUNTS[level], STRENGTHS[level]
    return (np.maximum(customers - d * tables, 0) + (s + d * totals.tables[level][room]) * base) / (s + totals.customers[level][room])


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of sorted keys, and the number of each key's value."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new], np.cumsum(new) - 1


class Seating:
    """The words of one bucket with their customers and tables in every restaurant."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, parents: np.ndarray, n_words: int) -> None:
        """``pairs`` are sorted numbers, word times contexts plus context; ``parents`` holds each context's parent, in order."""
        self.parents, n = parents, max(len(parents), 1)
        word, context = np.divmod(pairs, n)
        self.key, self.up = [None, None, None, pairs], [None] * 4  # word and restaurant, sorted, by level
        self.key[2], self.up[3] = runs(word * FINE + parents[context])
        self.key[1], self.up[2] = runs(self.key[2] // SPLIT)
        self.key[0], self.up[1] = runs(self.key[1] // COARSE)
        self.room = [np.zeros(len(self.key[0]), np.int64), self.key[1] % COARSE, self.key[2] % FINE, context]
        self.customers = [np.zeros(0)] * 3 + [counts.astype(float)]
        self.tables = [np.ones(len(k)) for k in self.key]
        self.count = np.bincount(word, counts, n_words)
        self.pass_up()

    def pass_up(self) -> None:
        """Each table is a customer of the parent."""
        for level in (3, 2, 1):
            self.customers[level - 1] = np.bincount(self.up[level], self.tables[level], len(self.key[level - 1]))
            self.tables[level - 1] = np.minimum(self.tables[level - 1], self.customers[level - 1])

    def totals(self) -> Totals:
        sizes = (*SHARED, len(self.parents))
        return Totals(*([np.bincount(r, x, n) for r, x, n in zip(self.room, side, sizes, strict=True)] for side in (self.customers, self.tables)), len(self.key[0]), int(self.count.sum()))

    def base(self, level: int, totals: Totals) -> np.ndarray:
        """What the parents of a level's restaurants predict, without the customers that each of these sent."""
        base = np.full(len(self.key[0]), 1 / (totals.types + 1))
        for k in range(level - 1):
            base = chance(k, totals, base, self.room[k], self.customers[k], self.tables[k])[self.up[k + 1]]
        if not level:
            return base
        up, k = self.up[level], level - 1
        left = self.customers[k][up] - self.tables[level]
        return chance(k, totals, base[up], self.room[k][up], left, np.minimum(self.tables[k][up], left))

    def sweep(self, totals: Totals, random: np.random.Generator) -> None:
        """Seat all words again, from the restaurants of whole words up."""
        for level in (3, 2, 1, 0):
            base, d = self.base(level, totals), DISCOUNTS[level]
            others = np.maximum(totals.tables[level][self.room[level]] - self.tables[level], 0)
            self.tables[level] = seat(self.customers[level], (STRENGTHS[level] + d * others) * base, d * base, d, random)
            self.pass_up()

    def predict(self, samples: list[tuple[list[np.ndarray], list[np.ndarray], Totals]], word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """The probability of each word in its context, averaged over samples of customers, tables and totals."""
        parent = self.parents[context]
        rooms = [np.zeros(len(word), np.int64), parent // SPLIT, parent, context]
        found = []
        for key, room, size in zip(self.key, rooms, (*SHARED, len(self.parents)), strict=True):
            wanted = word * size + room
            at = np.minimum(np.searchsorted(key, wanted), max(len(key) - 1, 0))
            found.append((at, key[at] == wanted) if len(key) else None)
        total = np.zeros(len(word))
        for customers, tables, totals in samples:
            p = 1 / (totals.types + 1)
            for level, room in enumerate(rooms):
                c, t = (x[level][found[level][0]] * found[level][1] if found[level] else np.zeros(len(word)) for x in (customers, tables))
                p = chance(level, totals, p, room, c, t)
            total += p
        return total / len(samples)


class Bucket:
    """The blocks of one range of words, read one at a time, and the seating of their distinct word pairs."""

    def __init__(self, blocks: pa.Table, n_spans: int) -> None:
        self.blocks = blocks
        self.number = blocks.column("bucket")[0].as_py()
        self.hashes = self.distinct("hashes")
        self.contexts = self.distinct("contexts")
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for k in range(len(blocks)):
            word, context, doc = self.places(k)
            held = np.unpackbits(self.cell("held_out", k, np.uint8))[doc].astype(bool)
            waiting.append(np.unique((word * len(self.contexts) + context)[~held], return_counts=True))
            size += len(waiting[-1][0])
            if size > len(pairs) or k == len(blocks) - 1:
                keys, n = (np.concatenate(x) for x in zip((pairs, counts), *waiting, strict=True))
                order = np.argsort(keys, kind="stable")
                pairs, at = runs(keys[order])
                counts = np.bincount(at, n[order], len(pairs)).astype(np.int64)
                waiting, size = [], 0
        self.seating = Seating(pairs, counts, (self.contexts >> (np.uint64(64) - CLASS_BITS)).astype(np.int64), len(self.hashes))
        self.span = (self.contexts % np.uint64(n_spans)).astype(np.int64)
        self.n_spans = n_spans

    def cell(self, column: str, k: int, kind: type) -> np.ndarray:
        return np.frombuffer(self.blocks.column(column)[k].as_py(), kind)

    def distinct(self, column: str) -> np.ndarray:
        return np.unique(np.concatenate([self.cell(column, k, np.uint64) for k in range(len(self.blocks))]))

    def places(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, context and document of each place in a block."""
        word = np.repeat(np.searchsorted(self.hashes, self.cell("hashes", k, np.uint64)), self.cell("counts", k, np.uint32))
        contexts = self.cell("contexts", k, np.uint64)
        places = self.cell("places", k, np.uint16 if len(contexts) <= 1 << 16 else np.uint32)
        return word, np.searchsorted(self.contexts, contexts)[places], np.cumsum(self.cell("docs", k, np.uint16), dtype=np.uint16)

    def asked(self, first: Totals | None) -> list[np.ndarray]:
        """By span, the contexts whose tables can change: all before the first sums are known, then those with a repeated pair."""
        some = np.arange(len(self.contexts)) if first is None else np.flatnonzero(first.customers[3] > first.tables[3])
        some = some[np.argsort(self.span[some], kind="stable")]
        return np.split(some, np.searchsorted(self.span[some], np.arange(1, self.n_spans)))

    def history(self, shared: list[Totals], sums: pa.Table) -> list[Totals]:
        """All totals so far: the shared ones, and for whole words the sums that this bucket got back."""
        found = {(s, j): (c, t) for s, j, c, t in zip(*(sums.column(x).to_pylist() for x in ("sweep", "span", "customers", "tables")), strict=True)}
        history: list[Totals] = []
        for k, above in enumerate(shared):
            first = history[0] if history else None
            customers, tables = (first.customers[3], first.tables[3].copy()) if first else (np.zeros(len(self.contexts)), np.zeros(len(self.contexts)))
            for j, some in enumerate(self.asked(first)):
                if len(some):
                    tables[some] = np.frombuffer(found[k, j][1], "<f4")
                    if not first:
                        customers[some] = np.frombuffer(found[k, j][0], "<f4")
            history.append(Totals([*above.customers, customers], [*above.tables, tables], above.types, above.tokens))
        return history

    def replay(self, history: list[Totals]) -> Iterator[int]:
        """Repeat the sweeps that started from these totals."""
        for k, totals in enumerate(history):
            self.seating.sweep(totals, np.random.default_rng((self.number, k)))
            yield k


def add_up(table: pa.Table) -> pa.Table:
    """Sums over all buckets: of the shared restaurants (span -1), or of a span's contexts, for each bucket that has them."""
    raw = {c: table.column(c).to_pylist() for c in ("contexts", "customers", "tables")}
    sweep, span = (table.column(c)[0].as_py() for c in ("sweep", "span"))
    if span < 0:
        total = np.zeros(2 * sum(SHARED) + 2)
        for part in raw["tables"]:
            total += np.frombuffer(part, "<f8")
        return pa.table({"sweep": pa.array([sweep], pa.int32()), "span": pa.array([span], pa.int32()), "bucket": pa.array([-1], pa.int32()), "customers": pa.array([b""]), "tables": pa.array([total.tobytes()])})
    contexts = [np.frombuffer(x, np.uint64) for x in raw["contexts"]]
    cuts = np.cumsum([len(x) for x in contexts])[:-1]
    names, at = np.unique(np.concatenate(contexts), return_inverse=True)
    back = {}
    for side in ("customers", "tables"):
        parts = np.concatenate([np.frombuffer(x, "<u4") for x in raw[side]])
        sums = np.bincount(at, parts, len(names)).astype("<f4")[at] if len(parts) else np.zeros(len(at), "<f4")[:0]
        back[side] = pa.array([x.tobytes() for x in np.split(sums, cuts)], pa.binary())
    return pa.table({"sweep": table.column("sweep"), "span": table.column("span"), "bucket": table.column("bucket"), **back})


def score_texts(docs: DataFrame, held_out: Column, sweeps: int = SWEEPS, n_buckets: int | None = None) -> DataFrame:
    """Scores of all documents by a model of those that are not held out.

    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (words seen in training),
    ``train_tokens``, ``base_score`` (a unigram model with one added to each count),
    ``score`` (both log10 probabilities of the text) and ``perplexity``.  Rows without a
    ``doc_id`` are scored too.  ``sweeps`` is how many samples of the seating are averaged.  The
    words are dealt into ``n_buckets``, and a task holds one of them; by default their number
    follows the size of the texts.
    """
    spark = docs.sparkSession
    name = f"word_blocks_{uuid.uuid4().hex[:12]}"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    if n_buckets is None:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_buckets = max(partitions(docs), -(-size // BUCKET_BYTES))
    n_spans = n_buckets // 4 + 1
    text_blocks(rows, n_buckets).repartition(n_buckets, "bucket").write.bucketBy(n_buckets, "bucket").option("compression", "zstd").saveAsTable(name)
    blocks = spark.table(name)

    def count_after(shared: list[Totals]):
        """Counts the customers and tables of a bucket after the sweeps that started from these totals."""

        def count(blocks, sums):
            bucket = Bucket(blocks, n_spans)
            history = bucket.history(shared, sums)
            for _ in bucket.replay(history):
                pass
            totals = bucket.seating.totals()
            rows = [(-1, b"", b"", totals.pack())]
            for j, some in enumerate(bucket.asked(history[0] if history else None)):
                if len(some):
                    customers = b"" if history else totals.customers[3][some].astype("<u4").tobytes()
                    rows.append((j, bucket.contexts[some].tobytes(), customers, totals.tables[3][some].astype("<u4").tobytes()))
            spans, *cells = zip(*rows, strict=True)
            n = len(rows)
            return pa.table({"sweep": pa.array([len(shared)] * n, pa.int32()), "span": pa.array(spans, pa.int32()), "bucket": pa.array([bucket.number] * n, pa.int32()), **{c: pa.array(x, pa.binary()) for c, x in zip(("contexts", "customers", "tables"), cells, strict=True)}})

        return count

    shared: list[Totals] = []
    sums = spark.createDataFrame([], SUMS)
    while len(shared) <= sweeps:
        parts = blocks.groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInArrow(count_after(list(shared)), "sweep int, span int, bucket int, contexts binary, customers binary, tables binary")
        found = keep(parts.groupBy("span").applyInArrow(add_up, SUMS), "context-sums")
        above = found.filter("span = -1").first()
        shared.append(Totals.unpack(np.frombuffer(above.tables, "<f8") if above else np.zeros(2 * sum(SHARED) + 2)))
        sums = sums.union(found.filter("span >= 0"))

    def score(blocks, sums):
        bucket = Bucket(blocks, n_spans)
        history, seating, samples = bucket.history(shared, sums), bucket.seating, []
        for k in bucket.replay(history[:-1]):
            samples.append((list(seating.customers), list(seating.tables), history[k + 1]))
        cells = []
        for k in range(len(blocks)):
            word, context, doc = bucket.places(k)
            pairs, place = np.unique(word * len(bucket.contexts) + context, return_inverse=True)  # in order, so looking them up is quick
            model = np.log10(seating.predict(samples, *np.divmod(pairs, max(len(bucket.contexts), 1))))[place]
            seen, n = seating.count[word], int(doc.max()) + 1 if len(doc) else 0
            cells.append([np.bincount(doc, x, n).astype(kind).tobytes() for x, kind in ((seen > 0, "<u4"), (np.log10(seen + 1), "<f8"), (model, "<f8"))])
        scores = {c: pa.array(list(x), pa.binary()) for c, x in zip(("known", "base", "model"), zip(*cells, strict=True), strict=True)}
        return pa.table({"block": blocks.column("block"), **scores, "held_out": blocks.column("held_out"), "doc_ids": blocks.column("doc_ids"), "lengths": blocks.column("lengths")})

    train_tokens, types = shared[0].tokens, shared[0].types

    def gather(table):
        named = next(k for k, x in enumerate(table.column("doc_ids").to_pylist()) if x is not None)
        ids, n = (np.frombuffer(table.column(c)[named].as_py(), "<i8") for c in ("doc_ids", "lengths"))
        known, base, model = (np.zeros(len(ids)) for _ in range(3))
        for total, column, kind in ((known, "known", "<u4"), (base, "base", "<f8"), (model, "model", "<f8")):
            for part in table.column(column).to_pylist():
                part = np.frombuffer(part, kind)
                total[: len(part)] += part
        held = np.unpackbits(np.frombuffer(table.column("held_out")[named].as_py(), np.uint8))[: len(ids)].astype(bool)
        return pa.table({
            "doc_id": pa.array(ids, mask=ids == NO_ID), "held_out": held, "n_tokens": n, "n_known": known.astype(np.int64), "train_tokens": np.full(len(ids), train_tokens),
            "base_score": base - n * np.log10(train_tokens + types + 1), "score": model, "perplexity": 10 ** np.minimum(-model / n, 300),
        })

    parts = blocks.groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInArrow(score, "block long, known binary, base binary, model binary, held_out binary, doc_ids binary, lengths binary")
    scores = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    result = keep(parts.groupBy("block").applyInArrow(gather, scores), "text-scores")
    spark.sql(f"DROP TABLE {name}")  # the blocks that this call stored
    return result


def held_out_by_id() -> Column:
    """A fixed seventh of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
