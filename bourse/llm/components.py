"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import Staging


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node beside it (or to itself)."""
    both = edges.unionByName(_turned(edges))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates the large-star and small-star steps until nothing changes: then
    every node hangs on the smallest node of its component.  Both steps are
    joins and minima, so a node with very many neighbours is reduced before
    the shuffle and its join partition can be split.  No edges give no rows.
    """
    edges = staging.table(
        "edges_0", edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, turn = edges.agg(mark).first()[0], 0
    while before[0]:
        turn += 1
        edges = staging.table(f"edges_{turn}", _small_star(_large_star(edges)))
        after = edges.agg(mark).first()[0]
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
