"""A bitmap of bounded size that tells which keys may belong to a set.

It lets a scan of all texts leave out most rows that a later exact join would drop.
Its size is fixed, so it can go to every task whatever the size of the set: a large
set only makes it let more rows through to the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def slot(key: Column | str) -> Column:
    """The place of a key in the bitmap."""
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS))


def only_wanted(docs: DataFrame, wanted: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Convert the rows of ``docs`` whose ``doc_id`` is among those of ``wanted``.

    A bitmap drops most other rows in the scan, before they are converted; an exact
    join drops the rest.
    """
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap(wanted.select(slot("doc_id")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near() -> Iterator[pa.RecordBatch]:
            bits = packed.value
            for batch in batches:
                at = batch.column(batch.num_columns - 1).to_numpy()
                found = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found))

        return convert(near())

    return docs.select("*", slot("doc_id").alias("place in the bitmap")).mapInArrow(run, schema).join(wanted.select("doc_id"), "doc_id", "left_semi")


def bitmap(slots: DataFrame) -> np.ndarray:
    """One boolean for each slot, from the only column of ``slots``.

    The tasks gather bits into words, so at most 2^18 words reach the caller.
    """
    place = slots.select(F.col(slots.columns[0]).alias("slot")).dropna()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("slot", F.lit(64)).cast("int"))
    words = place.groupBy(F.call_function("div", F.col("slot"), F.lit(64)).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    full = np.zeros(1 << BITS - 6, np.int64)
    full[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(full.view(np.uint8), bitorder="little").view(bool)
