"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before
kept, and the folder of the landed tables.  All but the last return documents
with the same columns.  ``run`` writes every stage's result as a table and
reads it again, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.llm import mixing, packing, passages, simhash, toxicity
from bourse.llm.staging import Staging


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the labelled ones finds toxic go."""
    return toxicity.without_toxic(docs, toxicity.fit_to_corpus(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, one document stays."""
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages that another document holds as well stay in one of them."""
    return passages.novel_text(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are taken, some of them twice, so that the sources reach their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces get their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; returns the packed pieces."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = staging.table(f"{number}-{name.replace(' ', '-')}", stage(spark, docs, folder))
    return docs
