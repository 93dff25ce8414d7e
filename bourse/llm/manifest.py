"""A Merkle manifest of a document table: one root digest for all rows, with a short proof for each.

Every document is a leaf.  The leaves of a source ascend by doc_id, and every
``ARITY`` consecutive nodes are hashed to their parent until one is left, the
source's subroot; the subroots of all sources give the root in the same way.
Leaves are held in aligned blocks.  A block keeps each of its levels as one
string of hexadecimal digests, so that a parent is the hash of a substring of
fixed width, and a node's siblings are the substrings beside it.  The blocks'
own roots are the leaves of the next round, until every tree has one node.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import Staging
from bourse.operators.keys import dense_key
from bourse.plans.joins import sized_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16
#: Levels of a block above its leaves, and the leaves that it has at most.
LEVELS = 3
BLOCK = ARITY**LEVELS
#: Characters of a digest.
WIDTH = 64


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over each field as ``-`` if it is null, else its bytes' number, a colon and the value."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in text)), 256)


def fold(digest: Column, siblings: Column) -> Column:
    """The root that a leaf digest and its siblings, from the lowest level up, lead to."""
    return F.aggregate(siblings, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level string, from number ``first`` on."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), (F.lit(count) * WIDTH).cast("int"))


def _beside(level: Column, node: Column) -> Column:
    """The digests on either side of a node within its run of siblings."""
    place = node % ARITY
    return F.struct(
        _digests(level, node - place, place).alias("left"), _digests(level, node + 1, ARITY - 1 - place).alias("right")
    )


def _parents(level: Column) -> Column:
    runs = F.ceil(F.length(level) / (ARITY * WIDTH))
    return F.array_join(
        F.transform(F.sequence(F.lit(0), runs - 1), lambda run: F.sha2(_digests(level, run * ARITY, ARITY), 256)), ""
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Groups ``(tree, nodes, position, digest, item)`` into blocks with their level strings.

    ``height`` is the number of levels that a tree still needs, up to those of
    a block; levels above it repeat the one below.
    """
    block = F.floor(F.col("position") / BLOCK).alias("block")
    grouped = (
        nodes.groupBy("tree", "nodes", block)
        .agg(F.sort_array(F.collect_list(F.struct("position", "digest", "item"))).alias("held"))
        .withColumn("height", sum((F.col("nodes") > ARITY**i).cast("int") for i in range(LEVELS)))
        .withColumn("items", F.col("held.item"))
        .withColumn("level_0", F.array_join("held.digest", ""))
    )
    for i in range(LEVELS):
        below = F.col(f"level_{i}")
        grouped = grouped.withColumn(f"level_{i + 1}", F.when(F.col("height") > i, _parents(below)).otherwise(below))
    return grouped.drop("held")


def _grow(nodes: DataFrame, staging: Staging, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of blocks over the nodes of one or more trees, and ``(tree, digest)``, their roots."""
    most, rounds = nodes.agg(F.max("nodes")).first()[0] or 0, []
    while True:
        blocks = staging.table(f"{name}_{len(rounds)}", _blocks(nodes))
        rounds.append(blocks)
        nodes = blocks.select(
            "tree",
            F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
            F.col("block").alias("position"),
            F.col(f"level_{LEVELS}").alias("digest"),
            F.lit(None).cast("string").alias("item"),
        )
        if most <= BLOCK:
            return rounds, nodes.select("tree", "digest")
        most = ceil(most / BLOCK)


def _siblings(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, position, digest, item, siblings)`` of every leaf.

    ``above`` has ``(tree, siblings)``: those of each tree's root.
    """
    found = above.withColumn("position", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        held = blocks.join(found.select("tree", F.col("position").alias("block"), "siblings"), ["tree", "block"])

        def run(number: Column) -> Column:
            higher = [_beside(F.col(f"level_{i}"), F.floor(number / ARITY ** (i - 1))) for i in range(1, LEVELS)]
            return F.struct(
                number.alias("number"),
                _digests(F.col("level_0"), number * ARITY, ARITY).alias("digests"),
                F.slice("items", (number * ARITY + 1).cast("int"), ARITY).alias("items"),
                F.concat(F.slice(F.array(*higher), 1, F.greatest(F.col("height") - 1, F.lit(0))), "siblings").alias("siblings"),
            )

        runs = F.transform(F.sequence(F.lit(0), F.ceil(F.size("items") / ARITY) - 1), run)
        found = (
            held.select("tree", "block", "height", F.explode(runs).alias("run"))
            .select("tree", "block", "height", "run", F.posexplode("run.items").alias("place", "item"))
            .select(
                "tree",
                (F.col("block") * BLOCK + F.col("run.number") * ARITY + F.col("place")).alias("position"),
                _digests(F.col("run.digests"), F.col("place"), 1).alias("digest"),
                "item",
                F.concat(
                    F.slice(F.array(_beside(F.col("run.digests"), F.col("place"))), 1, F.least("height", F.lit(1))),
                    "run.siblings",
                ).alias("siblings"),
            )
        )
    return found


def audit(documents: DataFrame, received: dict[str, str] | None = None, staging: Staging | None = None) -> DataFrame:
    """The manifest of ``documents``, and whether each row is still as the manifest says.

    Returns ``(doc_id, leaf, subroot, root, siblings, folded_root, verified)``
    for every row.  ``siblings`` is the row's proof: for each level from the
    leaf to the root, the digests to its ``left`` and ``right``.  ``received``
    names, for fields of the manifest, the column with the value found later,
    such as the text in a copy of the table.  ``folded_root`` follows from the
    received row and the proof, and ``verified`` says that it equals the root.

    Nulls are values of their own; null sources and ids come first.  Repeated
    rows are separate leaves.  An empty table gives no rows.  Columns other
    than the five fields and those of ``received`` are ignored.
    """
    staging = staging or Staging(documents.sparkSession, "manifest")
    found = {name: name for name in FIELDS} | (received or {})
    leaves = documents.select(
        "source",
        "doc_id",
        leaf_digest(*(F.col(f) for f in FIELDS)).alias("leaf"),
        leaf_digest(*(F.col(found[f]) for f in FIELDS)).alias("received"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf", "received")]
    # Always numbered across tasks: leaves are as many as documents.
    ordered = dense_key(staging.table("leaves", leaves), order, "place", f"{staging.root}/ordered", small_rows=0)
    # A tree is known by the place of its first leaf, which also orders the sources.
    trees = ordered.groupBy(F.col("source").alias("_source")).agg(F.min("place").alias("tree"), F.count("*").alias("nodes"))
    nodes = ordered.join(sized_broadcast(trees), F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree",
        "nodes",
        (F.col("place") - F.col("tree")).alias("position"),
        F.col("leaf").alias("digest"),
        F.struct("doc_id", "received").alias("item"),
    )
    rounds, subroots = _grow(nodes, staging, "documents")

    numbered = dense_key(subroots, [F.col("tree")], "place", f"{staging.root}/subroots")
    tops = numbered.select(
        F.lit(0).cast("long").alias("tree"),
        F.lit(subroots.count()).cast("long").alias("nodes"),
        (F.col("place") - 1).alias("position"),
        "digest",
        F.col("tree").alias("item"),
    )
    top_rounds, root = _grow(tops, staging, "sources")
    whole = "array<struct<left:string,right:string>>"
    above = _siblings(top_rounds, root.select("tree", F.array().cast(whole).alias("siblings")))
    digests = above.select(F.col("item").alias("_tree"), F.col("digest").alias("subroot"))
    root_digest = root.agg(F.max("digest")).first()[0]
    proofs = _siblings(rounds, above.select(F.col("item").alias("tree"), "siblings")).join(
        sized_broadcast(digests), F.col("tree") == F.col("_tree")
    )
    return proofs.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root_digest).cast("string").alias("root"),
        "siblings",
        fold(F.col("item.received"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
