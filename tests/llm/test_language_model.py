"""The language model against plain counts, a probability sum and held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import language_model
from forecourt.llm.language_model import ONE_BY_ONE, held_out_by_id, score_texts, seat


def made_up_text(rng: random.Random) -> str:
    """Words whose endings tell what may follow."""
    words, ending = [], "a"
    for _ in range(rng.randrange(5, 120)):
        ending = rng.choice({"a": "bbbc", "b": "ccca", "c": "aaab"}[ending])
        words.append(f"w{int(rng.paretovariate(0.7)) % 3000}{ending}")
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(documents):
    rng = random.Random(5)
    rows = [(k, made_up_text(rng)) for k in range(3000)] + [(3000, None), (3001, ""), (3002, "Never SEEN"), (7, "again w1a"), (3003, "w1a w2b " * 40_000)]
    return rows, score_texts(documents(rows, extra=True), held_out_by_id()).collect()


def test_counts_and_base(scored):
    rows, found = scored
    assert len(found) == len(rows)
    tokens = lambda text: [*(text or "").lower().split(), None]
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    counts = Counter(w for doc_id, text in rows if not held(doc_id) for w in tokens(text))
    n, v = sum(counts.values()), len(counts)
    order = lambda row: (row[0], row[2])
    expected = sorted(((doc_id, held(doc_id), len(t := tokens(text)), sum(w in counts for w in t), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t)) for doc_id, text in rows), key=order)
    got = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found), key=order)
    assert [x[:5] for x in got] == [x[:5] for x in expected]
    assert [x[5] for x in got] == pytest.approx([x[5] for x in expected], rel=1e-10)


def test_held_out_text_is_likelier_than_under_the_base(scored):
    found = [r for r in scored[1] if r.held_out and r.doc_id < 3000]
    gain = sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found)
    assert gain > 0.15
    assert all(r.score < 0 and r.perplexity > 1 for r in found)


def test_chances_of_different_texts_stay_below_one(documents):
    words = [f"w{k}" for k in range(30)]
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choice(words[: k % 30 + 1]) for _ in range(20))) for k in range(100)]
    probes = [(1000 + k, w) for k, w in enumerate([*words, "unknown", ""])]
    scores = {r.doc_id: r.score for r in score_texts(documents(rows + probes), F.col("doc_id") >= 1000).collect()}
    # All texts of at most one word can't be likelier than one together.
    assert 0.02 < sum(10 ** scores[doc_id] for doc_id, _ in probes) < 1


def test_whole_words_tell_what_follows(documents):
    # Both first words end alike, so only the whole word tells what comes next.
    pairs = [("sailing", "north"), ("trading", "south")]
    rows = [(k, " ".join(pairs[k % 2])) for k in range(200)]
    rows += [(1000, "sailing north"), (1001, "sailing south"), (1002, "trading north"), (1003, "trading south")]
    scores = {r.doc_id: r.score for r in score_texts(documents(rows), F.col("doc_id") >= 1000).collect()}
    assert min(scores[1000], scores[1003]) > max(scores[1001], scores[1002]) + 0.5


def test_more_text_is_dealt_into_more_buckets(documents, monkeypatch):
    dealt = []
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(language_model, "text_blocks", lambda docs, buckets, cut=language_model.text_blocks: dealt.append(buckets) or cut(docs, buckets))
    rows = [(k, "one word after another " * 10) for k in range(100)]
    scores = {round(r.score, 9) for r in score_texts(documents(rows), F.lit(False)).collect()}
    assert dealt == [23]
    assert len(scores) == 1


def test_seating_follows_the_single_steps():
    rng = np.random.default_rng(1)
    customers, pull, step, d = np.full(4000, 400), np.full(4000, 1.5), np.full(4000, 0.05), 0.7
    tables = np.ones(4000)
    for seated in range(1, 400):
        new = pull + step * tables
        tables += rng.random(4000) * (new + seated - d * tables) < new
    assert ONE_BY_ONE < 400
    assert seat(customers, pull, step, d, rng).mean() == pytest.approx(tables.mean(), rel=0.03)


def test_empty_table(documents):
    assert score_texts(documents([]), held_out_by_id()).collect() == []


def test_rows_without_an_id_are_scored(documents):
    rows = [(None, "some words"), (1, "some words"), (2, "some other words"), (None, None)]
    found = score_texts(documents(rows), held_out_by_id(), sweeps=3, n_buckets=5).collect()
    assert sorted((r.doc_id is None, r.n_tokens) for r in found) == [(False, 3), (False, 4), (True, 1), (True, 3)]
    assert all(r.score < 0 for r in found)
