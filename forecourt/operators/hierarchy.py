"""Trees stored as adjacency lists: subtrees, root paths and broken parent chains.

The expansions are recursive common table expressions, evaluated by Spark one
level per iteration; each iteration is a distributed join of the edge table
with the previous level, so nothing is walked on the driver.  Parent chains
that never reach a root are classified with pointer doubling: a logarithmic
number of self-joins, each cut from its lineage with ``checkpoint``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .ordering import number_in_order


def _depth_limit(edges: DataFrame) -> int:
    """More steps than any path without a cycle can have."""
    return edges.count() + 2


def _edges(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    return edges.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))


def descendants(
    edges: DataFrame,
    root: int,
    id_col: str = "id_categoria_item",
    parent_col: str = "id_categoria_item_pai",
    level_col: str = "nivel",
    with_path: bool = False,
) -> DataFrame:
    """The root and all its descendants with their depth (root = 1).

    Returns ``(id_col, parent_col, level_col)`` and, with ``with_path``, the
    array ``caminho`` of ids from the root down to the node.  Empty when no row
    has the root id.  The query fails with an error naming the root when a
    cycle is reachable from it; that happens exactly when the root itself lies
    on a cycle, so the expansion stops at the root's second visit and raises.
    """
    root = int(root)
    spark = edges.sparkSession
    walk = spark.sql(
        f"""
        WITH RECURSIVE walk(node, parent, depth, path) MAX RECURSION LEVEL {_depth_limit(edges)} AS (
            SELECT node, parent, 1, array(node) FROM {{e}} WHERE node = {root}
            UNION ALL
            SELECT e.node, e.parent, w.depth + 1, concat(w.path, array(e.node))
            FROM {{e}} AS e JOIN walk AS w ON e.parent = w.node
            WHERE w.depth = 1 OR w.node <> {root}
        )
        SELECT node, parent, depth, path FROM walk
        """,
        e=_edges(edges, id_col, parent_col),
    )
    # A cycle through the root makes the expansion revisit the root; that row
    # raises when the query runs, so the check costs no job of its own.
    back_to_root = (F.col("node") == root) & (F.col("depth") > 1)
    checked = F.when(
        back_to_root, F.raise_error(F.lit(f"category {root} lies on a cycle of parent links"))
    ).otherwise(F.col("node"))
    cols = [
        checked.alias(id_col),
        F.col("parent").alias(parent_col),
        F.col("depth").cast("int").alias(level_col),
    ]
    if with_path:
        cols.append(F.col("path").alias("caminho"))
    return walk.select(*cols)


def root_paths(
    edges: DataFrame,
    id_col: str = "id_categoria_item",
    parent_col: str = "id_categoria_item_pai",
) -> DataFrame:
    """Every node whose parent chain reaches a root (NULL parent).

    Columns: ``id_col``, ``raiz`` (the root), ``nivel`` (root = 1) and
    ``caminho`` (ids from the root down to the node).  Nodes on or below a
    cycle, or under a missing parent, are never reached from a root, so the
    expansion always terminates.
    """
    spark = edges.sparkSession
    walk = spark.sql(
        f"""
        WITH RECURSIVE walk(node, root, depth, path) MAX RECURSION LEVEL {_depth_limit(edges)} AS (
            SELECT node, node, 1, array(node) FROM {{e}} WHERE parent IS NULL
            UNION ALL
            SELECT e.node, w.root, w.depth + 1, concat(w.path, array(e.node))
            FROM {{e}} AS e JOIN walk AS w ON e.parent = w.node
        )
        SELECT node, root, depth, path FROM walk
        """,
        e=_edges(edges, id_col, parent_col),
    )
    return walk.select(
        F.col("node").alias(id_col),
        F.col("root").alias("raiz"),
        F.col("depth").cast("int").alias("nivel"),
        F.col("path").alias("caminho"),
    )


def _below(tops: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes of ``tops`` and all their descendants (tops must not lie on cycles)."""
    spark = edges.sparkSession
    return spark.sql(
        f"""
        WITH RECURSIVE walk(node) MAX RECURSION LEVEL {_depth_limit(edges)} AS (
            SELECT node FROM {{t}}
            UNION ALL
            SELECT e.node FROM {{e}} AS e JOIN walk AS w ON e.parent = w.node
        )
        SELECT node FROM walk
        """,
        t=tops,
        e=edges,
    )


def broken_chains(
    edges: DataFrame,
    id_col: str = "id_categoria_item",
    parent_col: str = "id_categoria_item_pai",
) -> DataFrame:
    """Nodes whose parent chain never reaches a root, with the reason.

    ``problema`` is 'pai_ausente' when the chain ends at a parent id with no
    row, 'ciclo' when the node lies on a cycle (a self-parent included) and
    'abaixo_de_ciclo' when its chain runs into a cycle it is not on.
    """
    e = _edges(edges, id_col, parent_col)
    rooted = root_paths(edges, id_col, parent_col).select(F.col(id_col).alias("node"))
    ids = e.select(F.col("node").alias("parent"))
    orphan_tops = e.where(F.col("parent").isNotNull()).join(ids, "parent", "left_anti").select("node")
    orphaned = _below(orphan_tops, e)

    # What is left forms a functional graph: every node's parent is also left.
    # After at least as many steps as it has nodes, every walk stands on a
    # cycle, and every cycle node is reached; so the image of that many steps
    # is exactly the set of cycle nodes.
    left = e.join(rooted, "node", "left_anti").join(orphaned, "node", "left_anti")
    n = left.count()
    shared_dir(edges.sparkSession)
    jump = left.select("node", F.col("parent").alias("ahead")).checkpoint()
    for _ in range(max(1, math.ceil(math.log2(max(n, 2))))):
        nxt = jump.select(F.col("node").alias("mid"), F.col("ahead").alias("ahead2"))
        jump = (
            jump.join(nxt, jump["ahead"] == nxt["mid"])
            .select("node", F.col("ahead2").alias("ahead"))
            .checkpoint()
        )
    on_cycle = jump.select(F.col("ahead").alias("node")).distinct()
    classified = left.join(on_cycle.withColumn("on_cycle", F.lit(True)), "node", "left").select(
        "node",
        F.when(F.col("on_cycle"), F.lit("ciclo")).otherwise(F.lit("abaixo_de_ciclo")).alias("problema"),
    )
    missing = orphaned.select("node", F.lit("pai_ausente").alias("problema"))
    return classified.unionByName(missing).select(F.col("node").alias(id_col), "problema")


def subtree_ranges(edges: DataFrame, id_col: str = "id_categoria_item", parent_col: str = "id_categoria_item_pai") -> DataFrame:
    """Nodes numbered so that each one's descendants follow it without a gap.

    Columns: ``id_col``, ``inicio`` (the node's number, from 1) and ``fim`` (the last number of
    its subtree), so a subtree is a range filter instead of a recursion.  Roots, and
    the children of a node, go by ascending id.  Nodes whose parents never reach a root are
    left out.
    """
    # In the order of their paths from the root, a node stands right before its descendants.
    paths = root_paths(edges, id_col, parent_col).select(id_col, "caminho")
    numbered = number_in_order(paths, [F.col("caminho").asc()])
    sizes = numbered.select(F.explode("caminho").alias(id_col)).groupBy(id_col).agg(F.count(F.lit(1)).alias("nos"))
    return numbered.join(sizes, id_col).select(id_col, F.col("ordem").alias("inicio"), (F.col("ordem") + F.col("nos") - 1).alias("fim"))
