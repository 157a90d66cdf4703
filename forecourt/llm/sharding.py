"""Shards of near equal size, packed by best fit decreasing, with equal texts kept together.

All documents with the same text form one group, which no shard boundary cuts.
Groups of a noticeable share of a shard are packed one by one.  The many small ones
are first gathered, by the hash of their text, into bundles much smaller than a
shard, so the plan has a bounded number of items at any size of the input:
at most ``2 * GRAIN`` for each shard.  Items enter by falling size the bin with the
tightest room that still holds them, which a balanced tree of the bins' room finds.

A null text counts as empty.  Repeated rows are placed one by one.  An empty table
gives an empty plan.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.storage import keep

GRAIN = 256  # bundles for each shard
BLOCKS = 256  # parts of a shard that are numbered on their own


class RoomTree:
    """Open bins by room, as a treap: a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root, self.random = None, random.Random(0)

    def _split(self, node, key):
        """The parts below ``key`` and from ``key`` on; a node is (priority, key, left, right)."""
        if node is None:
            return None, None
        priority, own, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (priority, own, left, low), high
        low, high = self._split(left, key)
        return low, (priority, own, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, room: int, bin_id: int) -> None:
        low, high = self._split(self.root, (room, bin_id))
        self.root = self._join(self._join(low, (self.random.random(), (room, bin_id), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of ``size`` or more."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[1][0], node[1][1] + 1))
        self.root = self._join(low, rest)
        return node[1]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item.  An item above the capacity gets a bin of its own."""
    tree, bins, out = RoomTree(), 0, [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = tree.take_tightest(sizes[k])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        room, out[k] = found
        if room > sizes[k]:
            tree.add(room - sizes[k], out[k])
    return out


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The bin of each item, with the least capacity at which ``shards`` bins do.

    Items larger than an even share of what is left take a bin alone, first.
    """
    order = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    out, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        out[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if rest:
        bins = shards - alone
        low, high = -(-left // bins), left
        step = max(1, low // 1000)
        best = None
        while best is None or high - low > max(1, low // 20_000):
            capacity = min(low + step, high) if best is None else (low + high) // 2
            plan = best_fit_decreasing([sizes[k] for k in rest], capacity)
            if max(plan) < bins:
                best, high = plan, capacity
            elif best is None:
                low, step = capacity, 2 * step
            else:
                low = capacity
        for k, b in zip(rest, best, strict=True):
            out[k] = alone + b
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and one more), ``text_crc32``, ``shard``
    and ``slot``, the row's place in its shard, counted from 0 without gaps."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = keep(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key")),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("text_key"), F.lit(shards * GRAIN)).cast("string"))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    item = F.when(F.col("size") * shards * GRAIN >= total, F.col("text_key")).otherwise(bundle)
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).orderBy("item").collect()
    plan = list(zip([x.item for x in items], pack_evenly([x.size for x in items], shards), strict=True))
    plan = F.broadcast(spark.createDataFrame(plan, "item string, shard int"))  # at most 2 * GRAIN rows for each shard
    large = plan.filter(~F.col("item").startswith("bundle ")).withColumnsRenamed({"item": "text_key", "shard": "own_shard"})
    small = plan.withColumnRenamed("shard", "bundle_shard")
    placed = rows.join(large, "text_key", "left").join(small, bundle == small["item"], "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block")
    )
    # Blocks are numbered on their own and moved by the rows before them, so that no task holds a shard.
    blocks = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = F.broadcast(blocks.select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return placed.join(blocks, ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + place - 1).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shards with the law they keep: near equal sizes in bytes.  That law fixes no
    place for one more shard, so ``grown_shard`` is null."""
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
