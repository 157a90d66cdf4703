"""Nearest neighbours by cosine, over partitions that a small classifier has learned.

A bounded sample of vectors is linked to its nearest neighbours, and the graph is halved
again and again where it holds together least, into partitions of equal size.  A network
with one hidden layer learns from a vector where its neighbours lie.  It deals every vector
to its most probable partition, and sends a query to the most probable ones until they hold
a neighbour with the probability ``COVER`` measured on the sample.  There all vectors are
compared in double precision.

``SAMPLE`` vectors, those with the lowest hash of their id, train the model; every vector is
indexed.  The number of partitions grows with the table, up to ``MOST_PARTITIONS``; larger
ones are searched in slices of about ``SLICE`` vectors, so no task holds more of them, while
queries pass by in batches.

Vectors that are null, empty or zero, or hold a null or non-finite component, take no part,
nor do rows without an id.  Shorter vectors count as if zeros followed.  Of rows that share
an id the one with the least vector counts.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.storage import keep, partitions

SAMPLE = 8_192
NEIGHBOURS = 10  # of each sampled vector
HIDDEN = 128
EPOCHS = 12
COVER = 0.96  # share of the neighbours, in the sample, that the partitions searched hold
PARTITION = 512  # vectors in a partition, until there are MOST_PARTITIONS
MOST_PARTITIONS = 512
SLICE = 1 << 16


def matrix(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column as rows of doubles, and which ones they are.

    Each is scaled by a power of two, which changes no cosine and keeps squares finite.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(width or 0, int(sizes.max(initial=0)))
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    largest = np.abs(rows).max(1, initial=0)
    usable = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    return np.ldexp(rows[usable], -np.frexp(largest[usable])[1][:, None]), usable


def unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """For each row the places of its ``k`` nearest other rows."""
    out = np.empty((len(rows), k), np.int64)
    for at in range(0, len(rows), 1024):
        near = rows[at : at + 1024] @ rows.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        out[at : at + 1024] = np.argpartition(-near, k - 1, 1)[:, :k]
    return out


def halves(members: np.ndarray, near: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Two equal parts of a graph with few links between them.

    Averaging over neighbours leaves the slowest mode of the graph, which differs most
    across its thinnest place; the median cuts it there.
    """
    place = np.full(len(near), -1)
    place[members] = np.arange(len(members))
    links = place[near[members]]
    inside = links >= 0
    source, target = np.repeat(np.arange(len(members)), inside.sum(1)), links[inside]
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.bincount(source, minlength=len(members)) + 1.0
    mode = np.random.default_rng(len(members)).standard_normal(len(members))
    for _ in range(rounds):
        mode -= np.average(mode, weights=degree)
        mode = (mode + np.bincount(source, mode[target], len(members))) / degree
        mode /= np.abs(mode).max() or 1
    order = np.argsort(mode, kind="stable")
    return members[order[: len(order) // 2]], members[order[len(order) // 2 :]]


def balanced_partitions(near: np.ndarray, count: int) -> np.ndarray:
    """The partition of each node of a graph; their sizes differ by one at most at each halving."""
    parts = [np.arange(len(near))]
    while len(parts) < count:
        parts = [half for part in parts for half in halves(part, near)]
    label = np.empty(len(near), np.int64)
    for k, part in enumerate(parts):
        label[part] = k
    return label


@dataclass
class Router:
    """A network that tells in which partitions the neighbours of a vector lie."""

    weights: list[np.ndarray]  # of the hidden layer and of the partitions, each with its constants
    reach: float  # the partitions searched have this probability together
    width: int  # components of a vector

    def layers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, shift, outer, constant = self.weights
        hidden = np.maximum(rows @ inner + shift, 0)
        score = hidden @ outer + constant
        score = np.exp(score - score.max(1, keepdims=True))
        return hidden, score / score.sum(1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return self.layers(unit(rows))[1]

    def route(self, rows: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries and the partitions to search for them, which hold ``least`` vectors at least."""
        chance = self.probabilities(rows)
        order = np.argsort(-chance, 1, kind="stable")
        before = np.cumsum(np.take_along_axis(chance, order, 1), 1) - np.take_along_axis(chance, order, 1)
        held = np.cumsum(sizes[order], 1) - sizes[order]
        query, rank = np.nonzero(((before < self.reach) | (held < least)) & (sizes[order] > 0))
        return query, order[query, rank]


def train_router(rows: np.ndarray, count: int) -> Router:
    """Learn ``count`` partitions from a sample of vectors, an eighth of which measures how far to search."""
    pick = np.random.default_rng(7)
    width, rows = rows.shape[1], unit(rows)
    router = Router([pick.normal(0, 2**0.5, (width, HIDDEN)), np.zeros(HIDDEN), pick.normal(0, 0.01, (HIDDEN, count)), np.zeros(count)], 1.0, width)
    router.weights = [w.astype(np.float32) for w in router.weights]
    if count == 1:
        return router
    near = neighbour_graph(rows, NEIGHBOURS)
    part = balanced_partitions(near, count)
    share = np.zeros((len(rows), count), np.float32)  # of a vector and its neighbours in each partition
    np.add.at(share, (np.arange(len(rows))[:, None], np.column_stack([part, part, part, part, part[near]])), 1 / (NEIGHBOURS + 4))
    order = pick.permutation(len(rows))
    held, taken = np.split(order, [len(rows) // 8])
    mean, square = ([np.zeros_like(w) for w in router.weights] for _ in range(2))
    steps = [batch for _ in range(EPOCHS) for batch in np.array_split(pick.permutation(taken), max(1, len(taken) // 256))]
    for k, batch in enumerate(steps, 1):
        hidden, chance = router.layers(rows[batch])
        error = (chance - share[batch]) / len(batch)
        back = (error @ router.weights[2].T) * (hidden > 0)
        for w, m, s, slope in zip(router.weights, mean, square, (rows[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(0)), strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w -= 3e-3 * (1 - k / (len(steps) + 1)) * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
    # The probability of all partitions up to that of each neighbour, for vectors not learned from.
    chance = router.layers(rows)[1]
    place, own = chance.argmax(1)[near[held]], chance[held]
    least = np.take_along_axis(own, place, 1)
    needed = np.stack([np.where(own > least[:, [k]], own, 0).sum(1) for k in range(NEIGHBOURS)], 1)
    router.reach = float(np.quantile(needed, COVER)) + 1e-6
    return router


def build_index(vectors: DataFrame) -> tuple[Router, DataFrame]:
    """The trained router and all usable vectors (``vec_id``, ``embedding``) with their partition ``part``."""
    first = vectors.filter("vec_id is not null and embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = keep(first, "vectors")
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    usable = matrix(sample.column("embedding"), found.width)[0]
    count = min(MOST_PARTITIONS, 1 << max(0, (found.rows // PARTITION).bit_length() - 1))
    router = train_router(usable, count if len(usable) > 2 * max(count, NEIGHBOURS) else 1)
    shipped = rows.sparkSession.sparkContext.broadcast(router)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, usable = matrix(batch.column("embedding"), shipped.value.width)
            part = shipped.value.probabilities(vectors).argmax(1) if len(usable) else usable
            batch = batch.take(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["vec_id", "embedding", "part"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return router, keep(rows.mapInArrow(run, f"{columns}, part int"), "vector-index")


@dataclass
class Candidates:
    """The vectors of a slice, with the ``copies`` lowest ids of each vector."""

    ids: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def gather(cls, parts: list[tuple[np.ndarray, np.ndarray]], copies: int) -> Candidates:
        ids, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
        same = np.unique(np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)[1]
        order = np.lexsort((ids, same))
        first = np.searchsorted(same[order], same[order])
        few = order[np.arange(len(order)) - first < copies]
        return cls(ids[few], rows[few], np.linalg.norm(rows[few], axis=1))

    def nearest(self, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of queries and of their ``k`` nearest vectors here other than their own, and the cosines."""
        norms, step = np.linalg.norm(rows, axis=1), max(1, (1 << 22) // len(self.ids))
        for at in range(0, len(ids), step):
            some = slice(at, at + step)
            near = rows[some] @ self.rows.T / norms[some, None] / self.norms
            near[ids[some, None] == self.ids] = -np.inf
            least = np.partition(near, -k, 1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
            query, found = np.nonzero(near >= np.maximum(least, -2)[:, None] - 1e-9)
            # Equal vectors get equal cosines in this order of summing, whatever their place.
            cosine = (rows[at + query] * self.rows[found]).sum(1) / (norms[at + query] * self.norms[found])
            order = np.lexsort((self.ids[found], -cosine, query))
            query, found, cosine = query[order], found[order], cosine[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield ids[at + query[best]], self.ids[found[best]], cosine[best]


def search(router: Router, index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine ``score``.

    ``queries`` has ``vec_id`` and ``embedding``.  A vector with the query's own id is passed
    over.  Equal cosines go by the smaller id.
    """
    sizes = np.zeros(router.weights[3].shape, np.int64)
    for row in index.groupBy("part").count().collect():
        sizes[row.part] = row["count"]
    slices = np.maximum(1, -(-sizes // SLICE))
    shipped = index.sparkSession.sparkContext.broadcast(router)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, usable = matrix(batch.column("embedding"), shipped.value.width)
            if len(usable):
                query, part = shipped.value.route(vectors, sizes, k + 1)
                times = slices[part]
                cut = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                rows = batch.take(pa.array(np.repeat(usable[query], times)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.repeat(part, times), pa.int32()), pa.array(cut, pa.int32())], ["vec_id", "embedding", "part", "slice"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, held = None, [], None
        for batch in batches:
            cell = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("part", "slice", "asked")], 1)
            edges = np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1
            for a, b in pairwise([0, *edges.tolist(), len(cell)]):
                part, cut, asked = cell[a].tolist()
                if (part, cut) != now:
                    now, parts, held = (part, cut), [], None
                ids = batch.column("vec_id").to_numpy()[a:b]
                rows = matrix(batch.column("embedding").slice(a, b - a), shipped.value.width)[0]
                if not asked:
                    parts.append((ids, rows))
                elif parts:
                    held = held or Candidates.gather(parts, k + 1)
                    for found in held.nearest(ids, rows, k):
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    kind = index.schema["vec_id"].dataType.simpleString()
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in index.select("vec_id", "embedding", "part").schema)
    asked = queries.select("vec_id", "embedding").mapInArrow(send, f"{columns}, slice int")
    cut = F.pmod(F.xxhash64("vec_id"), F.get(F.array(*map(F.lit, slices.tolist())), "part")).cast("int")
    rows = index.withColumn("slice", cut).withColumn("asked", F.lit(0)).unionByName(asked.withColumn("asked", F.lit(1)))
    rows = rows.repartition(partitions(index), "part", "slice").sortWithinPartitions("part", "slice", "asked")
    found = rows.mapInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
