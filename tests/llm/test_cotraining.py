"""Quality scores on held-out labels and on odd tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from support import data_dir

from forecourt.llm.cotraining import WordSets, score_quality, train


def test_accuracy_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    known = labels.filter(held).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, labels.filter(~held)).join(known, "doc_id").toPandas()
    assert len(scored) > 1000
    assert scored[scored.label == 1].kept.mean() > 0.97
    assert scored[scored.label == 0].kept.mean() < 0.05
    assert abs(scored.quality.mean() - scored.label.mean()) < 0.15


def test_any_unlabelled_document_can_teach(spark, documents):
    # Made-up texts: capitals tell bad ones, and only the surest of these, last by the hash of their id, say "evenone".
    ids = [r.id for r in spark.range(10_000).orderBy(F.xxhash64("id")).collect()]
    rows = [(doc_id, "LOUD WORDS EVENONE" if k >= 9_500 else "LOUD words evening" if k % 2 else "calm words evening") for k, doc_id in enumerate(ids)]
    labels = spark.createDataFrame([(doc_id, 1 - k % 2) for k, doc_id in enumerate(ids[:100])], "doc_id long, quality int")
    word = WordSets.of(np.frombuffer(b"evenone", np.uint8), np.array([0, 7])).words[0]
    assert train(documents(rows), labels).text[word] < 0


def test_odd_tables(spark, documents):
    rows = [(1, "good words here"), (1, "good words here"), (2, None), (3, ""), (None, "no id"), (4, "bad ### " * 50_000)]
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    found = score_quality(documents(rows, extra=True), labels).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.quality <= 1 for r in found)
    assert len({r.quality for r in score_quality(documents(rows), labels.limit(0)).collect()}) == 1
    assert score_quality(documents([]), labels).collect() == []
