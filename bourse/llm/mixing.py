"""Mixing document sources to target weights by Sainte-Lague apportionment.

The mix is measured in blocks of equally many words.  Whole numbers of blocks
go to the sources, and within a source to its shards, by highest quotients;
a shard then takes its quota of blocks from its documents in seeded order.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.staging import Staging

#: Sources in code point order weigh these, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: The mix has this share of all words.
MIX_SHARE = 1.5
#: No source and no document is taken more often.
MAX_REPEATS = 2
BLOCK_WORDS = 64
#: Words of a shard, on average: what one task puts in order.
SHARD_WORDS = 2**22
SEED = 10

WORD = r"[^\x20\x09-\x0D]+"


def apportion(rows: DataFrame, votes: str, seats: Column, within: list[str]) -> DataFrame:
    """Adds ``quota``: each row's whole share of ``seats``, by the highest quotients votes / (1, 3, 5, ...).

    ``within`` names the columns whose values form one election.  Rows must be
    distinct; rows without votes get none.  Most seats follow from the divisor:
    only quotients that may lie on either side of the last seat are ranked,
    about two for each row.
    """
    election, columns = Window.partitionBy(*within), rows.columns
    # With n rows, 2 * seats -+ n bound the divisor at which all seats are given.
    odd_share = F.col(votes) / F.col("_all")
    bounded = (
        rows.withColumn("_seats", seats.cast("long"))
        .withColumn("_all", F.sum(votes).over(election))
        .withColumn("_n", F.count("*").over(election))
        .where("_all > 0")
        .withColumn("_sure", F.greatest(F.lit(0), F.floor((odd_share * (2 * F.col("_seats") - F.col("_n")) + 1) / 2) - 1))
        .withColumn("_most", F.floor((odd_share * (2 * F.col("_seats") + F.col("_n")) + 1) / 2) + 1)
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(election))
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
    )
    place = F.row_number().over(election.orderBy(F.desc("_quotient"), *(c for c in columns if c not in within)))
    won = (F.col(votes) > 0) & (F.col("_place") <= F.col("_open"))
    return (
        bounded.withColumn("_place", place)
        .groupBy(*columns, "_sure")
        .agg(F.count_if(won).alias("_won"))
        .select(*columns, (F.col("_sure") + F.col("_won")).alias("quota"))
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)``: the words wanted of each source.

    Sources share ``MIX_SHARE`` of all words by weight.  What a source cannot
    give within ``MAX_REPEATS`` goes to the others by weight.  Filled in the
    order of words available per weight, the highest share per weight that any
    source sees is the one at which nothing is left over.
    """
    weights = F.array(*(F.lit(w) for w in WEIGHTS))
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    by_room = every.orderBy(F.col("most") / F.col("weight"), "place")
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", place)
        .withColumn("weight", F.get(weights, (F.col("place") - 1) % len(WEIGHTS)))
        .withColumn("most", (MAX_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("left", MIX_SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(every))
        .select("source", "source_size", F.least(F.col("most"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix(documents: DataFrame, seed: int = SEED, staging: Staging | None = None) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every document.

    ``size`` counts the words of its text (null: 0), ``target`` is what its
    source should give, and ``taken`` the words that the mix takes of it,
    repeats counted: 0, 1 or 2 times its size, except for the document at which
    a shard's quota ends.  The same rows and seed give the same mix, whatever
    their order.  Repeated rows are separate documents; an empty table gives no
    rows.  Other columns are ignored.
    """
    staging = staging or Staging(documents.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staging.table("sizes", documents.select("doc_id", "source", size.alias("size")))
    targets = staging.table("targets", source_targets(sizes)).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    shards = 1 + F.floor(F.col("source_size") / SHARD_WORDS)
    dealt = (
        sizes.join(targets, same_source)
        .drop("_source")
        .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("shard", F.pmod("order", shards))
    )
    # Blocks go to sources, then to the shards of each.
    every_block = F.round(F.sum("target").over(Window.partitionBy("_all_sources")) / BLOCK_WORDS)
    quotas = apportion(targets.withColumn("_all_sources", F.lit(0)), "target", every_block, ["_all_sources"])
    quotas = quotas.select("_source", F.col("quota").alias("blocks"))
    sharded = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, same_source).drop("_source")
    shard_quotas = staging.table("shards", apportion(sharded, "shard_size", F.col("blocks"), ["source"])).where("shard_size > 0").select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        "shard_size",
        F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MAX_REPEATS).alias("quota"),
    )

    before = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("quota") % F.col("shard_size") - F.coalesce("before", F.lit(0))
    taken = F.expr("quota div shard_size") * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))
    return (
        dealt.withColumn("before", F.sum("size").over(before))
        .join(shard_quotas, same_source & (F.col("shard") == F.col("_shard")), "left")
        .select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("taken"))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents``, each row as often as the mix takes it (the last one of a shard rounded to whole times).

    Returns the columns of ``documents``.  Documents without words or without
    doc_id go; rows that share a doc_id are taken equally often.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix(documents).where("size > 0").groupBy("doc_id").agg(F.max(times).alias("_times")).where("_times > 0")
    return (
        documents.join(taken.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"))
        .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(documents.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
