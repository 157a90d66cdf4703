"""Shared helpers of these tests: a session and small tables of documents."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, or from (doc_id, text) pairs."""

    def build(rows, extra: bool = False):
        rows = [row if isinstance(row, tuple) else (k, row) for k, row in enumerate(rows)]
        rows = [(doc_id, text, "en", f"site{(doc_id or 0) % 3}", len(text or "")) for doc_id, text in rows]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        # Names that the operators use inside must not clash with a table's own columns.
        return df.selectExpr("*", "1 AS n", "'x' AS size", "2 AS count", "'y' AS component", "3 AS slot") if extra else df

    return build
