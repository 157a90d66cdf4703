"""Quality classifier by co-training on two views of a document.

The *text* view counts hashed words; the *metadata* view has what a page list tells
without reading the words: language, site, length and layout (lines, capitals,
digits, marks).  Each view has a logistic regression of its own, fitted on labelled
documents.  Over ``ROUNDS`` rounds each classifier labels the unlabelled documents it
is surest of, and the other one learns from them.  Held-out labelled documents then
calibrate both views and weigh them into one score.

At most ``LABELLED`` labelled documents are used, those with the lowest hash of their id.
All unlabelled documents can be picked: their views are stored once, and the executors
find the limits of confidence over all of them and sum the gradients of those beyond.
Null and empty texts have the features of a text without words.  Repeated rows are
scored each on its own.  With no labels of both kinds the score is their mean, or 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import keep
from forecourt.llm.text_hash import chunks, distinct, hash_words

LABELLED = 8_000
STEPS = 10  # over all confident documents, in a round
SLICES = 16  # of the gradients, summed side by side
ROUNDS = 3
CONFIDENT = 0.1  # share of the unlabelled documents that a view hands over in a round, from each end
WORD_FEATURES = 1 << 16
SITE_FEATURES = 256
CAPITAL, DIGIT, LETTER_OR_SPACE = (np.zeros(256, np.int64) for _ in range(3))
CAPITAL[65:91] = DIGIT[48:58] = 1
LETTER_OR_SPACE[[*range(65, 91), *range(97, 123), *range(48, 58), *range(128, 256), 9, 10, 13, 32]] = 1


@dataclass
class Sparse:
    """Rows of (feature, value) pairs; row r owns the places bounds[r] : bounds[r + 1]."""

    feature: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.value * weights[self.feature])])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def gradient(self, error: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.feature, self.value * np.repeat(error, np.diff(self.bounds)), size)

    def take(self, rows: np.ndarray) -> Sparse:
        n = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[rows] - bounds[:-1], n)
        return Sparse(self.feature[at], self.value[at], bounds)


@dataclass
class WordSets:
    """The distinct words of documents, as hashes of two bytes, and how many of all words they are, in tenths."""

    words: np.ndarray
    bounds: np.ndarray
    tenths: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> WordSets:
        words = hash_words(data, offsets)
        doc = np.repeat(np.arange(len(words.counts)), words.counts)
        found, doc = distinct(words.hashes & np.uint64(WORD_FEATURES - 1), doc)
        bounds = np.searchsorted(doc, np.arange(len(offsets)))
        return cls(found.astype(np.uint16), bounds, 10 * np.diff(bounds) // np.maximum(words.counts, 1))

    def view(self) -> Sparse:
        """Which words a document has, each row of length 1, and its tenths."""
        n = np.diff(self.bounds)
        feature = np.insert(self.words.astype(np.int64), self.bounds[:-1], WORD_FEATURES + self.tenths)
        value = np.insert(np.repeat(1 / np.sqrt(np.maximum(n, 1)), n), self.bounds[:-1], 0.5)
        return Sparse(feature, value, self.bounds + np.arange(len(self.bounds)))


def metadata_view(data: np.ndarray, offsets: np.ndarray, lang: list, source: list) -> Sparse:
    """Language and site by hash, and measures of length and layout, with a constant."""
    size = np.diff(offsets)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)

    lines = np.searchsorted(np.flatnonzero(data == 10), offsets)
    line = np.log1p(size / (np.diff(lines) + 1)) / 10
    measures = [np.ones(len(size)), np.log1p(size) / 10, line, share(CAPITAL), share(DIGIT), 1 - share(LETTER_OR_SPACE)]
    # Steps let a linear model find ranges, such as too many capitals.
    steps = [m > t for m, limits in ((measures[3], (0.05, 0.2)), (measures[5], (0.01, 0.05, 0.1))) for t in limits]
    columns = np.stack([*measures, *steps], 1).astype(float)
    hashed = np.array([[zlib.crc32(f"{kind}={x}".encode()) % SITE_FEATURES for kind, x in zip(("lang", "site"), pair, strict=True)] for pair in zip(lang, source, strict=True)]).reshape(-1, 2)
    feature = np.hstack([hashed, np.broadcast_to(SITE_FEATURES + np.arange(columns.shape[1]), columns.shape)])
    value = np.hstack([np.full(hashed.shape, 0.3), columns])
    return Sparse(feature.ravel(), value.ravel(), np.arange(len(size) + 1) * feature.shape[1])


SIZES = (WORD_FEATURES + 11, SITE_FEATURES + 11)


def views(batch: pa.RecordBatch) -> Iterator[tuple[int, int, WordSets, Sparse]]:
    """The words and the metadata view of runs of documents (columns: doc_id, text, lang, source)."""
    lang, source = batch.column(2).to_pylist(), batch.column(3).to_pylist()
    for first, last, data, offsets in chunks(batch.column(1)):
        yield first, last, WordSets.of(data, offsets), metadata_view(data, offsets, lang[first:last], source[first:last])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: Sparse, y: np.ndarray, size: int, steps: int = 80, rate: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, with both labels of equal weight (Adam, small ridge)."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    each = np.where(y > 0.5, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for k in range(1, steps + 1):
        slope = x.gradient(each * (sigmoid(x.dot(weights)) - y), size) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate / np.sqrt(k) * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weights


@dataclass
class QualityModel:
    """Weights of both views, and the logistic regression that calibrates and joins their margins."""

    text: np.ndarray
    metadata: np.ndarray
    joint: np.ndarray  # constant, text, metadata

    def score(self, text: Sparse, metadata: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins = [np.clip(text.dot(self.text), -20, 20), np.clip(metadata.dot(self.metadata), -20, 20)]
        return sigmoid(margins[0]), sigmoid(margins[1]), sigmoid(self.joint[0] + self.joint[1] * margins[0] + self.joint[2] * margins[1])


VIEWS = "words binary, tenths long, metadata_features binary, metadata_values binary"


def pack_views(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and both views of each document, packed (columns: doc_id, text, lang, source, label)."""

    def cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        places = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(values))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, metadata in views(batch):
                packed = [cells(text.words, text.bounds), pa.array(text.tenths), cells(metadata.feature.astype("<u2"), metadata.bounds), cells(metadata.value.astype("<f4"), metadata.bounds)]
                own = [batch.column(k).slice(first, last - first) for k in (0, 4)]
                yield pa.RecordBatch.from_arrays([*own, *packed], ["doc_id", "label", *(x.split()[0] for x in VIEWS.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"), "lang", "source", F.col("label").cast("double"))
    return rows.mapInArrow(run, f"doc_id {kind}, label double, {VIEWS}")


def unpack_views(rows: pa.Table | pa.RecordBatch) -> list[Sparse]:

    def cells(name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        parts = rows.column(name).to_pylist()
        return np.frombuffer(b"".join(parts), kind), np.cumsum([0, *map(len, parts)]) // np.dtype(kind).itemsize

    text = WordSets(*cells("words", "<u2"), rows.column("tenths").to_numpy())
    feature, bounds = cells("metadata_features", "<u2")
    return [text.view(), Sparse(feature.astype(np.int64), cells("metadata_values", "<f4")[0], bounds)]


@dataclass
class Lesson:
    """Weights of both views in a round, and the margins below and above which they are sure."""

    weights: list[np.ndarray]
    limits: list[tuple[float, float]]


def taught_labels(lessons: list[Lesson], both: list[Sparse]) -> list[np.ndarray]:
    """What each view has been taught by the other one, later lessons over earlier ones; NaN: nothing."""
    labels = [np.full(len(view.bounds) - 1, np.nan) for view in both]
    for lesson in lessons:
        for k, (view, weights, (low, high)) in enumerate(zip(both, lesson.weights, lesson.limits, strict=True)):
            margin = view.dot(weights)
            labels[1 - k][margin <= low] = 0
            labels[1 - k][margin >= high] = 1
    return labels


def confidence_limits(pool: DataFrame, weights: list[np.ndarray]) -> list[tuple[float, float]]:
    """For each view, the margins that cut off the surest documents at either end; empty without documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(view.dot(w)) for view, w in zip(unpack_views(batch), weights, strict=True)], ["text", "metadata"])

    found = pool.mapInArrow(run, "text double, metadata double").approxQuantile(["text", "metadata"], [CONFIDENT, 1 - CONFIDENT], 0.001)
    return [(min(x[0], -1.0), max(x[1], 1.0)) for x in found if x]


def taught_slopes(pool: DataFrame, lessons: list[Lesson], weights: list[np.ndarray]) -> list[tuple[np.ndarray, int]]:
    """Summed gradient and number of the documents taught as 0 and as 1, for the text view, then for the other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * sum(SIZES) + 4)
        for batch in batches:
            both, parts = unpack_views(batch), []
            for view, label, w, size in zip(both, taught_labels(lessons, both), weights, SIZES, strict=True):
                error = sigmoid(view.dot(w)) - label
                for kind in (0, 1):
                    parts += [view.gradient(np.where(label == kind, error, 0), size), [np.sum(label == kind)]]
            total += np.concatenate(parts)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "sums": pa.array([x.tobytes() for x in np.array_split(total.astype(np.float32), SLICES)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(x, np.float32) for x in table.column("sums").to_pylist()], 0, float)
        return pa.table({"slice": table.column("slice")[:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    kinds = "slice int, sums binary"
    rows = pool.mapInArrow(run, kinds).groupBy("slice").applyInArrow(add, kinds).toArrow().sort_by("slice")
    total = np.concatenate([np.frombuffer(x) for x in rows.column("sums").to_pylist()])
    parts = np.split(total, np.cumsum([size + 1 for size in SIZES for _ in (0, 1)])[:-1])
    return [(part[:-1], int(part[-1])) for part in parts]


def learn_on(pool: DataFrame, lessons: list[Lesson], x: list[Sparse], y: np.ndarray, rate: float = 0.3) -> list[np.ndarray]:
    """Go on from the last weights, with the labelled documents and all that the lessons label."""
    weights = [w.copy() for w in lessons[-1].weights]
    mean, square = ([np.zeros(size) for size in SIZES] for _ in range(2))
    for step in range(1, STEPS + 1):
        taught = taught_slopes(pool, lessons, weights)
        for k, (view, size) in enumerate(zip(x, SIZES, strict=True)):
            error, slope = sigmoid(view.dot(weights[k])) - y, 1e-5 * weights[k]
            for kind, (more, n) in enumerate(taught[2 * k : 2 * k + 2]):
                slope += 0.5 * (view.gradient(np.where(y == kind, error, 0), size) + more) / max(np.sum(y == kind) + n, 1)
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * slope, 0.99 * square[k] + 0.01 * slope**2
            weights[k] -= rate / np.sqrt(step) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit both views on a bounded number of labelled and on all unlabelled documents."""
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    picked = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    columns = docs.select("doc_id", "text", "lang", "source")
    rows = pack_views(columns.join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"])).toArrow().sort_by("doc_id")
    label, x = rows.column("label").to_numpy().astype(float), unpack_views(rows)
    if len(np.unique(label)) < 2:
        share = float(label.mean()) if len(label) else 0.5
        return QualityModel(np.zeros(SIZES[0]), np.zeros(SIZES[1]), np.array([60 * share - 30, 0, 0]))
    every = np.arange(len(label))
    held, taken = every[::5], every[every % 5 > 0]
    if len(np.unique(label[taken])) < 2 or len(np.unique(label[held])) < 2:
        held = taken = every
    own, y = [view.take(taken) for view in x], label[taken]
    weights = [fit(view, y, size) for view, size in zip(own, SIZES, strict=True)]
    pool = keep(pack_views(columns.withColumn("label", F.lit(None))).join(known.select("doc_id"), "doc_id", "left_anti").select(*(x.split()[0] for x in VIEWS.split(", "))), "unlabelled-views")
    lessons: list[Lesson] = []
    while len(lessons) < ROUNDS and (limits := confidence_limits(pool, weights)):
        lessons.append(Lesson(weights, limits))
        weights = learn_on(pool, lessons, own, y)
    margins = np.stack([np.ones(len(held)), *(np.clip(v.take(held).dot(w), -20, 20) for v, w in zip(x, weights, strict=True))], 1)
    dense = Sparse(np.tile(np.arange(3), len(held)), margins.ravel(), 3 * np.arange(len(held) + 1))
    return QualityModel(*weights, fit(dense, label[held], 3, steps=300, rate=0.3))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the calibrated ``quality`` from 0 to 1, the score of either view, and ``kept`` (0.5 or more)."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, metadata in views(batch):
                by_text, by_metadata, joint = model.value.score(text.view(), metadata)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(joint), pa.array(by_text), pa.array(by_metadata), pa.array(joint >= 0.5)], ["doc_id", "quality", "text_score", "metadata_score", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary"), "lang", "source").mapInArrow(run, f"doc_id {kind}, quality double, text_score double, metadata_score double, kept boolean")
