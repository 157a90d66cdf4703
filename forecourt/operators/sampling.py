"""Exact stratified sampling that stays distributed however large a stratum is.

Every row gets a reproducible pseudo-random number ``u`` in [0, 1) from a hash
of the seed and its id.  A stratum of ``n`` rows keeps exactly its ``k``
smallest ``u`` — a uniformly random ``k``-subset.  Finding them never sorts a
whole stratum in one task:

1. a per-stratum threshold with a safe margin keeps a candidate superset of
   about ``k`` rows (strata whose candidates fall short are retried with a
   larger margin, so the result stays exact);
2. candidates fall into sub-ranges of ``u`` of a few thousand rows each;
   counting rows per sub-range finds the sub-range holding the ``k``-th row;
3. every candidate below that sub-range is kept, and only the boundary
   sub-range is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4096
_U_BITS = 53


def uniform_key(seed: int, id_col: str) -> Column:
    """A reproducible value in [0, 1) per id, from a 64-bit hash of the seed and the id."""
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    return F.shiftrightunsigned(h, 64 - _U_BITS).cast("double") / float(2**_U_BITS)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (strata may have NULL values)."""
    renamed = {k: f"_rk{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(k).alias(v) for k, v in renamed.items()], *[c for c in right.columns if c not in renamed])
    cond = None
    for k, v in renamed.items():
        test = F.col(k).eqNullSafe(F.col(v))
        cond = test if cond is None else cond & test
    return left.join(r, cond).drop(*renamed.values())


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    fraction: float,
    seed: int,
) -> DataFrame:
    """Exactly ``ceil(fraction · n)`` rows of each stratum of ``n`` rows, uniformly chosen.

    NULL stratum values form strata of their own.  ``id_col`` must be unique.
    """
    strata = list(strata)
    rows = df.withColumn("_u", uniform_key(seed, id_col))
    sizes = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint")
    )
    margin = 6.0
    pending = sizes
    chosen_parts = []
    for _ in range(8):
        limits = pending.withColumn(
            "_t",
            F.least(
                F.lit(1.0),
                (F.col("_k") + F.lit(margin) * F.sqrt(F.col("_k")) + F.lit(20.0)) / F.col("_n"),
            ),
        )
        cands = _null_safe_join(rows, limits.select(*strata, "_k", "_t"), strata).where(F.col("_u") < F.col("_t"))
        cand_counts = cands.groupBy(*strata).agg(F.count(F.lit(1)).alias("_c"))
        checked = _null_safe_join(limits, cand_counts, strata)
        short = checked.where(F.col("_c") < F.col("_k")).select(*strata, "_n", "_k")
        enough = checked.where(F.col("_c") >= F.col("_k")).select(*strata, "_k", "_t", "_c")
        chosen_parts.append(_smallest_k(cands, enough, strata, id_col))
        if short.isEmpty():
            break
        pending = short
        margin *= 4.0
    else:
        raise RuntimeError("stratified sample did not converge")
    out = chosen_parts[0]
    for part in chosen_parts[1:]:
        out = out.unionByName(part)
    return out.drop("_u")


def _smallest_k(cands: DataFrame, limits: DataFrame, strata: list[str], id_col: str) -> DataFrame:
    """Among candidates of strata in ``limits``, the ``_k`` rows with the smallest ``_u``."""
    per = limits.withColumn("_r", F.greatest(F.lit(1), F.ceil(F.col("_c") / F.lit(ROWS_PER_RANGE))).cast("bigint"))
    c = _null_safe_join(cands.drop("_k", "_t"), per.select(*strata, "_k", "_t", "_r"), strata).withColumn(
        "_b", F.least(F.col("_r") - 1, F.floor(F.col("_u") / F.col("_t") * F.col("_r"))).cast("bigint")
    )
    ranges = c.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_m"), F.first("_k").alias("_k"))
    w = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_m").over(w), F.lit(0)))
    # Sub-ranges wholly kept, and the one holding the k-th row.
    whole = ranges.where(F.col("_before") + F.col("_m") <= F.col("_k")).select(*strata, "_b")
    edge = ranges.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_m") > F.col("_k"))).select(
        *strata, "_b", (F.col("_k") - F.col("_before")).alias("_need")
    )
    keys = [*strata, "_b"]
    kept = _null_safe_join(c, whole, keys)
    edge_rows = _null_safe_join(c, edge, keys)
    wr = Window.partitionBy(*strata, "_b").orderBy("_u", id_col)
    edge_kept = edge_rows.withColumn("_pos", F.row_number().over(wr)).where(F.col("_pos") <= F.col("_need"))
    cols = [x for x in cands.columns if x not in ("_k", "_t")]
    return kept.select(*cols).unionByName(edge_kept.select(*cols))

