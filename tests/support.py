"""Helpers shared by the tests: a local session, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of the test exports: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def local_session():
    from forecourt.session import build_session

    spark = build_session(
        "forecourt-tests",
        master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="forecourt-ckpt-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def counted(df, rows_read):
    """``df``, adding the number of its rows to an accumulator each time it is read."""

    def count(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def duck_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view of every table of an export."""
    con = duckdb.connect()
    for name in sorted(path.stem for path in Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        # Compare decimals by value: 5.880 and 5.88 are the same amount.
        return str(v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(_canon(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return canonical_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return canonical_rows(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left: {only_a}; only right: {only_b}"
