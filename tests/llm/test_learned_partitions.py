"""Nearest neighbours, against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from forecourt.llm import learned_partitions
from forecourt.llm.learned_partitions import balanced_partitions, build_index, neighbour_graph, search, unit

SCHEMA = "vec_id long, embedding array<double>"


def all_pairs(vectors: dict[int, list[float]], queries: list[int], k: int = 5) -> list[tuple]:
    out = []
    for query in queries:
        near = []
        for other, vector in vectors.items():
            if other != query:
                cosine = float(np.dot(vector, vectors[query]) / np.linalg.norm(vector) / np.linalg.norm(vectors[query]))
                near.append((-round(cosine, 9), other))
        out += [(query, rank, other, -score) for rank, (score, other) in enumerate(sorted(near)[:k], 1)]
    return out


def found(df) -> list[tuple]:
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in df.collect())


def test_small_tables_are_searched_in_full(spark):
    pick = np.random.default_rng(1)
    vectors = {k: pick.normal(size=8).tolist() for k in range(200)}
    vectors |= {k: vectors[3] for k in range(300, 330)}  # copies, which tie
    odd = [(400, None), (401, []), (402, [0.0] * 8), (403, [1.0, None]), (404, [math.nan, 1.0]), (405, [math.inf]), (None, [1.0])]
    rows = [*vectors.items(), *odd, *list(vectors.items())[:5]]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "2 AS slice", "'x' AS score")
    router, index = build_index(table)
    assert index.count() == len(vectors)
    queries = [0, 3, 50, 310]
    assert found(search(router, index, index.filter(index.vec_id.isin(queries)))) == all_pairs(vectors, queries)


def test_few_or_no_vectors(spark):
    router, index = build_index(spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0]), (3, [0.0, 1e-200])], SCHEMA))
    assert found(search(router, index, index)) == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    router, index = build_index(spark.createDataFrame([], SCHEMA))
    assert search(router, index, index).count() == 0


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(learned_partitions, "SLICE", 300)


def test_recall_over_many_partitions(spark, small_slices):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(40, 16))
    vectors = {k: (centres[k % 40] + 0.5 * pick.normal(size=16)).tolist() for k in range(6_000)}
    router, index = build_index(spark.createDataFrame(list(vectors.items()), SCHEMA))
    assert index.select("part").distinct().count() > 4
    queries = list(range(0, 6_000, 50))
    got = found(search(router, index, index.filter("vec_id % 50 = 0")))
    want = all_pairs(vectors, queries)
    assert len(got) == len(want)
    assert len({x[::2] for x in got} & {x[::2] for x in want}) >= 0.9 * len(want)


def test_partitions_are_balanced_and_hold_neighbours_together():
    pick = np.random.default_rng(3)
    rows = unit(np.repeat(np.eye(8), 64, 0) + 0.1 * pick.normal(size=(512, 8)))
    near = neighbour_graph(rows, 10)
    part = balanced_partitions(near, 8)
    assert np.bincount(part).tolist() == [64] * 8
    assert (part[near] == part[:, None]).mean() > 0.7
