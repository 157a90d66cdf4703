"""Reading the point-of-sale tables with their declared schemas.

``load_tables`` returns lazy DataFrames: nothing is scanned until a job runs,
so each job's filters and column choices still reach the Parquet scan.  The
declared type of every column is checked against the file footer first; a
missing column, or a stored type that cannot be widened to the declared one
without loss, raises :class:`SchemaMismatch` before any data is read or
written.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it in an incompatible type."""


_INTEGRAL_DIGITS = {
    T.ByteType: 3,
    T.ShortType: 5,
    T.IntegerType: 10,
    T.LongType: 19,
}


def widens_without_loss(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` is exactly representable in ``declared``."""
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return type(stored) in _INTEGRAL_DIGITS
    if isinstance(declared, T.DecimalType):
        if type(stored) in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[type(stored)] <= declared.precision - declared.scale
        if isinstance(stored, T.DecimalType):
            return (
                stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale
            )
        return False
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.DateType)
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.CharType, T.VarcharType))
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to their declared types."""
    declared = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{table}.{field.name}: missing")
        elif not widens_without_loss(stored[field.name], field.dataType):
            problems.append(
                f"{table}.{field.name}: stored as {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(
        *[
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` and conform it to the declared schema."""
    path = os.path.join(source_dir, f"{table}.parquet")
    return conform(spark.read.parquet(path), table)


class PosTables:
    """The eleven tables of one point-of-sale export, as lazy DataFrames.

    A table given as a zero-argument function is read (and its schema
    checked) the first time a job touches it, so a job reading three tables
    never opens the other eight.
    """

    def __init__(self, frames: dict[str, DataFrame | Callable[[], DataFrame]]):
        missing = set(TABLE_NAMES) - set(frames)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._frames = dict(frames)
        self._derived: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames")
        if frames is None or name not in frames:
            raise AttributeError(name)
        value = frames[name]
        if not isinstance(value, DataFrame):
            value = value()
            frames[name] = value
        return value

    def derived(self, key, build):
        """A small table derived from this export, built once and kept in memory.

        Used for dimension-sized results (the category subtree, the products in
        scope) that several stages of one job read.
        """
        if key not in self._derived:
            self._derived[key] = build().persist()
        return self._derived[key]

    def replace(self, **tables: DataFrame) -> "PosTables":
        out = PosTables({**self._frames, **tables})
        if not set(tables) & {"categoria_item", "item", "unidade_medida"}:
            out._derived.update(self._derived)
        return out

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, source_dir: str, eager: bool = False) -> PosTables:
    """The eleven tables of ``source_dir`` with their declared schemas.

    Each table is opened on first use; with ``eager`` all schemas are checked now.
    """
    if eager:
        return PosTables({name: read_table(spark, source_dir, name) for name in TABLE_NAMES})
    # Each loader remembers its DataFrame, so views made with ``replace`` share
    # the tables already opened instead of reading their footers again.
    return PosTables({name: cache(partial(read_table, spark, source_dir, name)) for name in TABLE_NAMES})


def tables_from_frames(frames: dict[str, DataFrame]) -> PosTables:
    """Conform caller-supplied DataFrames (for example from a catalog) to the declared schemas."""
    return PosTables({name: conform(frames[name], name) for name in TABLE_NAMES})
