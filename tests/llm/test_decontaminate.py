"""Overlaps with benchmark items against a comparison of all alignments."""

from __future__ import annotations

import random

import pytest

from forecourt.llm.decontaminate import benchmark_overlaps, drop_contaminated


@pytest.fixture(scope="module")
def benchmark(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(f"b{rng.randrange(500)}" for _ in range(n))) for k, n in enumerate([12, 30, 60, 200])]
    return spark.createDataFrame([*rows, rows[1], (7, None), (8, ""), (9, "too short to search"), (None, "no name")], "item_id long, text string")


def made_up_words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_copies_are_found_and_clean_documents_are_not(documents, benchmark):
    rng, items, rows, planted = random.Random(4), {r.item_id: r.text for r in benchmark.collect() if r.item_id is not None}, [], {}
    for doc_id in range(200):
        text = made_up_words(rng, rng.randrange(0, 300))
        if doc_id % 4 == 0:
            item = doc_id // 4 % 4
            passage = items[item].upper().split()
            for at in range(rng.randrange(8), len(passage), 8):  # every eighth word is replaced
                if doc_id % 8:
                    passage[at] = "other"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
            planted[doc_id] = (item, at)
        rows.append((doc_id, "\n".join(text)))
    rows += [rows[0], (300, None), (301, ""), (302, items[9]), (303, "b1 " * 2000)]
    found = benchmark_overlaps(documents(rows, extra=True), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc_id, item) for doc_id, (item, _) in planted.items()}
    for r in found:
        item, at = planted[r.doc_id]
        n = len(items[item].split())
        assert r.doc_start - r.item_start == at
        assert r.matched >= 0.6 * n and r.doc_end - r.doc_start <= n
    left = drop_contaminated(documents(rows, extra=True), benchmark)
    assert left.columns == documents(rows, extra=True).columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(doc_id for doc_id, _ in rows if doc_id not in planted)


def test_empty_tables(documents, benchmark):
    assert benchmark_overlaps(documents([]), benchmark).count() == 0
    assert drop_contaminated(documents(["some text"]), benchmark.limit(0)).count() == 1
