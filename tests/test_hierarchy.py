"""Subtrees, root paths and broken parent chains on a made-up category table."""

from __future__ import annotations

import pytest

from forecourt.operators.hierarchy import broken_chains, descendants, root_paths

# Made up: roots 1 and 50; 1 -> 2 -> 3; a three-node cycle 10 -> 11 -> 12 -> 10 with
# 13 hanging below it; a self-parent 20 with 21 below; 30 under a missing parent 99
# and 31 below 30.
EDGES = [
    (1, None), (2, 1), (3, 2), (50, None),
    (10, 12), (11, 10), (12, 11), (13, 10),
    (20, 20), (21, 20),
    (30, 99), (31, 30),
]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "id_categoria_item bigint, id_categoria_item_pai bigint")


def test_descendants_with_depth(edges):
    assert {tuple(r) for r in descendants(edges, 1).collect()} == {(1, None, 1), (2, 1, 2), (3, 2, 3)}


def test_missing_root_is_empty(edges):
    assert descendants(edges, 777).count() == 0


def test_root_on_a_cycle_fails(edges):
    with pytest.raises(Exception, match="cycle"):
        descendants(edges, 11).collect()
    with pytest.raises(Exception, match="cycle"):
        descendants(edges, 20).collect()


def test_below_a_cycle_is_a_tree(edges):
    assert {r[0] for r in descendants(edges, 13).collect()} == {13}


def test_root_paths(edges):
    got = {r[0]: (r[1], r[2], list(r[3])) for r in root_paths(edges).collect()}
    assert got == {1: (1, 1, [1]), 2: (1, 2, [1, 2]), 3: (1, 3, [1, 2, 3]), 50: (50, 1, [50])}


def test_broken_chains(edges):
    got = {r[0]: r[1] for r in broken_chains(edges).collect()}
    assert got == {
        10: "ciclo", 11: "ciclo", 12: "ciclo", 13: "abaixo_de_ciclo",
        20: "ciclo", 21: "abaixo_de_ciclo",
        30: "pai_ausente", 31: "pai_ausente",
    }


def test_a_tree_of_any_depth(spark):
    from forecourt.operators.hierarchy import broken_chains, descendants, root_paths

    edges = spark.createDataFrame([(k, k - 1 if k else None) for k in range(150)], "id_categoria_item bigint, id_categoria_item_pai bigint")
    assert descendants(edges, 0).count() == 150
    assert root_paths(edges).agg({"nivel": "max"}).first()[0] == 150
    assert broken_chains(edges).count() == 0
