"""Toxicity scores for whole documents: boosted trees over a few dense features.

A lexicon is learned first: terms that toxic documents hold far more often than
others.  Features say how densely a text uses them, how close they stand to
words that address the reader, and how much it shouts or disguises words.
Gradient-boosted trees turn the features into a margin, and an isotonic fit
turns the margin into a probability.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.staging import Staging

#: Labelled documents that the model is fitted on, about, if there are more; chosen by a hash of their id.
TRAINING_ROWS = 10_000
#: Terms of the lexicon, at most: those with the surest odds.
LEXICON_TERMS = 2_000
#: How many standard errors a term's log-odds must lie above zero.
SUREST = 4.0
#: Besides whole words, their first letters are terms, so that inflected forms count.
STEM_LETTERS = (4, 5)
#: Words between a lexicon term and a word of address that count as near.
NEAR_WORDS = 5

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "¿¡«»“”„’…"

MIXED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
STRETCHED = re.compile(r"(\w)\1\1")

FEATURES = [
    "density", "weight", "stems", "distinct", "addressed", "capitals", "exclamations", "punctuation", "disguised", "stretched",
]


def plain_word(word: str) -> str:
    """A word in lower case, without punctuation around it and with disguised letters restored."""
    word = word.lower().strip(EDGES)
    return word.translate(DISGUISES) if not word.isalpha() and not word.isdigit() else word


def text_terms(text: str | None) -> set[str]:
    """The distinct words of a text, and their stems marked by a hyphen."""
    words = {plain_word(w) for w in set((text or "").split())} - {""}
    return words | {w[:n] + "-" for n in STEM_LETTERS for w in words if len(w) > n}


class Reader:
    """Computes the features of texts; what is known of a word is kept for the next texts."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.marks = lru_cache(maxsize=2**17)(self._marks)

    def _marks(self, word: str) -> tuple[float, float, bool, bool, bool, bool] | None:
        """Lexicon weights of the word and its stem, and whether it addresses the reader, shouts, is disguised or stretched."""
        plain = plain_word(word)
        marks = (
            self.lexicon.get(plain, 0.0),
            max([self.lexicon.get(plain[:n] + "-", 0.0) for n in STEM_LETTERS]),
            plain in SECOND_PERSON,
            len(word) > 2 and word.isupper(),
            not word.isalpha() and bool(MIXED.search(word)),
            bool(STRETCHED.search(word)),
        )
        return marks if any(marks) else None

    def features(self, text: str | None) -> tuple[float, ...]:
        """The features of a whole text, in the order of ``FEATURES``; all zero for a text without words."""
        text = text or ""
        words = text.split()
        if not words:
            return (0.0,) * len(FEATURES)
        marked = [(place, marks) for place, marks in enumerate(map(self.marks, words)) if marks]
        hits = [(place, max(whole, stem)) for place, (whole, stem, *_) in marked if whole or stem]
        address = [place for place, marks in marked if marks[2]]
        near = sum(bisect_left(address, p - NEAR_WORDS) < bisect_right(address, p + NEAR_WORDS) for p, _ in hits)
        count = lambda i: sum(marks[i] > 0 for _, marks in marked) / len(words)
        return (
            count(0),
            sum(weight for _, weight in hits) / len(words),
            count(1),
            math.log1p(len({words[place] for place, _ in hits})),
            near / len(words),
            count(3),
            text.count("!") / len(text),
            sum(map(text.count, ".,;:?")) / len(text),
            count(4),
            count(5),
        )


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the terms that documents with ``toxic = 1`` hold more often than others, beyond doubt."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The documents are a bounded sample, so a task's terms fit into its memory.
        holders = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                holders[toxic].update(text_terms(text))
        toxic, clean = holders[1], holders[0]
        yield pd.DataFrame([(term, n, clean[term]) for term, n in toxic.items()], columns=["term", "t", "c"])
        yield pd.DataFrame([(term, 0, n) for term, n in clean.items() if term not in toxic], columns=["term", "t", "c"])

    totals = labelled.agg(*(F.count_if(F.col("toxic") == y).alias(name) for name, y in (("toxic", 1), ("clean", 0)))).first()
    # Odds with half a document added to every count, and their standard error.
    odds = F.log((F.col("t") + 0.5) / (totals["toxic"] - F.col("t") + 0.5)) - F.log((F.col("c") + 0.5) / (totals["clean"] - F.col("c") + 0.5))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    best = (
        labelled.select("text", "toxic")
        .mapInPandas(count, "term string, t long, c long")
        .groupBy("term")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .where("t >= 3")
        .select("term", odds.alias("odds"), (odds / error).alias("sure"))
        .where(F.col("odds") > 0)
    )
    # A term seen only in toxic documents has a large error; a few documents must do for small corpora.
    sure = best.where(F.col("sure") >= min(SUREST, 1 + math.log10(1 + totals["toxic"])))
    return {r["term"]: r["odds"] for r in sure.orderBy(F.desc("sure"), "term").limit(LEXICON_TERMS).collect()}


@dataclass
class ToxicityModel:
    """A fitted model; without trees it gives every text the same score."""

    lexicon: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, text: str = "text", column: str = "score") -> DataFrame:
        """Adds the probability that each text is toxic."""
        if self.trees is None:
            return documents.withColumn(column, F.lit(self.base_rate))
        # The caller's columns travel in one struct, so that none of them meets a name used here.
        kept = [c for c in documents.columns if c != column]
        rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(f"`{text}`").alias("text"))
        margins = _margins(with_features(rows, self.lexicon), self.trees)
        scored = self.calibration.transform(margins)
        bounded = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_calibrated")))
        return scored.select(*(f"row.`{c}`" for c in kept), bounded.alias(column))


def with_features(documents: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """Adds the vector ``_features``."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(lexicon)
        for texts in batches:
            yield pd.DataFrame([reader.features(t) for t in texts], columns=FEATURES)

    named = documents.withColumn("_named", features(text)).select("*", *(F.col(f"_named.{n}").alias(f"_{n}") for n in FEATURES))
    return VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features").transform(named)


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("_margin", vector_to_array("_raw")[1])


def fit(labelled: DataFrame, staging: Staging | None = None) -> ToxicityModel:
    """Learns from ``(doc_id, text, toxic)``; rows with a null label are ignored, equal texts count once.

    About ``TRAINING_ROWS`` rows are used.  A fifth of them is kept from the
    trees for the calibration.  If either class is missing, the model gives the
    share of toxic rows (0 without any).
    """
    staging = staging or Staging(labelled.sparkSession, "toxicity")
    order = F.xxhash64("doc_id")
    rows = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = TRAINING_ROWS / max(TRAINING_ROWS, rows.select("doc_id").count())
    rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(10**9)) < share * 10**9)
    # Of equal texts the same one counts in every run, and rows keep their order, so that reruns learn the same model.
    rows = rows.groupBy("text").agg(F.min(order).alias("place"), F.min_by("toxic", order).alias("toxic"))
    # The sample is small and would be read by one task.
    parts = labelled.sparkSession.sparkContext.defaultParallelism
    rows = staging.table("training", rows.repartition(parts, "place").sortWithinPartitions("place"))
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel({}, rate)
    lexicon = learn_lexicon(rows)
    featured = staging.table("features", with_features(rows, lexicon).select("_features", "toxic", F.pmod("place", F.lit(5)).alias("fold")))
    # Toxic rows are rare; with equal class weights the trees separate both.
    weight = F.when(F.col("toxic") == 1, 1 - rate).otherwise(rate)
    trees = GBTClassifier(
        featuresCol="_features", labelCol="toxic", weightCol="weight", predictionCol="_predicted",
        maxIter=10, maxDepth=3, stepSize=0.3, seed=5,
    )
    trees = trees.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    trees = trees.fit(featured.where("fold > 0").withColumn("weight", weight))
    held = _margins(featured, trees).where("fold = 0").select("_margin", F.col("toxic").cast("double").alias("toxic"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="toxic", predictionCol="_calibrated").fit(held)
    return ToxicityModel(lexicon, rate, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from, to measure the model on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_to_corpus(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the labels of all documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit(documents.select("doc_id", "text").join(known, "doc_id"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below one half, with their columns as they are; null and empty texts are scored too."""
    return model.score(documents, column="_score").where("_score < 0.5").select(documents.columns)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, with a mark on those whose labels were not learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_to_corpus(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.score(documents).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
