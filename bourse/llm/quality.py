"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each text gives a vector of rates.  Per language and source, the minimum
covariance determinant estimate describes the bulk of the vectors: the mean and
covariance of those three quarters of the rows that lie closest together.  A
document far from its group's bulk, by Mahalanobis distance, is rejected.  All
of it is DataFrame operations; groups are only ever aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 10
#: Percent of the words that may lie in repeated windows of WINDOW words.
MAX_REPEATED = 20
WINDOW = 5

#: Rows below which a group's covariance is not estimated.
MIN_GROUP = 50
#: Share of a group's rows that the estimate rests on.
BULK = 0.75
#: The covariance of the closest 75 % of normal vectors in four dimensions is too small by this factor.
BULK_SCALE = 1.49
#: Rounds of choosing the closest rows anew; the determinant rarely falls after the third.
ROUNDS = 4
#: Squared distance beyond which a vector is an outlier: one normal vector in a million.
MAX_DISTANCE = 33.4
#: Standard deviation that every rate has at least, so that a rate which is zero in the bulk
#: does not reject the first document that has a little of it.
LEAST_SPREAD = 0.1


def _where_repeated(windows: str) -> Column:
    """Of the ``(hash, place)`` pairs sorted by hash, the places whose hash occurs again."""
    beside = lambda i: F.get(F.col(windows), i)["hash"]
    again = F.filter(F.col(windows), lambda x, i: x["hash"].eqNullSafe(beside(i - 1)) | x["hash"].eqNullSafe(beside(i + 1)))
    return F.sort_array(F.transform(again, lambda x: x["place"]))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds the counts that the rules use, over whole texts; a null text has no words.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_lines``
    (with a word) and ``n_dup_lines`` (equal to an earlier one);
    ``n_repeat_words`` (words in windows of five that occur again in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    window = lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(WINDOW)))
    last = F.col("n_words") - WINDOW
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
    gap = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_places"), i + 1) - x, F.lit(WINDOW)))
    return (
        documents.withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last.cast("int")), window)).otherwise(F.array()))
        .withColumn("_sorted", F.when(repeated, F.sort_array(pairs)).otherwise(F.array()))
        .withColumn("_places", _where_repeated("_sorted"))
        .withColumn("n_repeat_words", F.aggregate(F.transform("_places", gap), F.lit(0).cast("long"), lambda a, b: a + b))
        .drop("_words", "_lines", "_windows", "_sorted", "_places")
    )


def _rates() -> list[Column]:
    """The vector of a text: logarithms and roots make the rates about normal, and a prior steadies short texts."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        F.log((chars + 100) / (words + 20)),
        F.log1p(100 * F.col("n_symbols") / (chars + 100)),
        F.sqrt(F.col("n_repeat_words") / (words + 20)),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
    ]


#: Names of the rates, in the order of ``_rates``.
RATES = ["rate_0", "rate_1", "rate_2", "rate_3"]


def _total(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _cholesky() -> dict[str, Column]:
    """The covariance's triangular root, entry by entry, each from entries before it."""
    entries = {}
    for i in range(len(RATES)):
        for j in range(i + 1):
            value = F.col(f"cov_{i}{j}") - _total([F.lit(0.0), *(F.col(f"root_{i}{k}") * F.col(f"root_{j}{k}") for k in range(j))])
            entries[f"root_{i}{j}"] = F.sqrt(value) if i == j else value / F.col(f"root_{j}{j}")
    return entries


def _distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance, by forward substitution in the triangular root."""
    for i, rate in enumerate(RATES):
        before = _total([F.lit(0.0), *(F.col(f"root_{i}{k}") * F.col(f"_part_{k}") for k in range(i))])
        rows = rows.withColumn(f"_part_{i}", (F.col(rate) - F.col(f"mean_{i}") - before) / F.col(f"root_{i}{i}"))
    parts = [f"_part_{i}" for i in range(len(RATES))]
    return rows.withColumn("distance", _total([F.col(p) * F.col(p) for p in parts])).drop(*parts)


def _estimate(bulk: DataFrame, scale: float) -> DataFrame:
    """Mean and triangular root of the covariance of each group's rows."""
    pairs = [(i, j) for i in range(len(RATES)) for j in range(i + 1)]
    found = bulk.groupBy("group").agg(
        *(F.avg(rate).alias(f"mean_{i}") for i, rate in enumerate(RATES)),
        *(F.covar_pop(RATES[i], RATES[j]).alias(f"cov_{i}{j}") for i, j in pairs),
    )
    for i, j in pairs:
        found = found.withColumn(f"cov_{i}{j}", F.col(f"cov_{i}{j}") * scale + (LEAST_SPREAD**2 if i == j else 0))
    for name, value in _cholesky().items():
        found = found.withColumn(name, value)
    return found.drop(*(f"cov_{i}{j}" for i, j in pairs))


def bulk_estimates(vectors: DataFrame, staging: Staging) -> DataFrame:
    """The minimum covariance determinant estimate of each ``group`` of ``vectors``.

    Starts from the rows closest to the medians and then keeps choosing the rows
    closest to the last estimate, which never raises the determinant.
    """
    medians = vectors.groupBy("group").agg(*(F.percentile_approx(r, 0.5).alias(f"mean_{i}") for i, r in enumerate(RATES)))
    medians = medians.select("*", *(F.lit(float(i == j)).alias(f"root_{i}{j}") for i in range(len(RATES)) for j in range(i + 1)))
    estimate = staging.table("estimate_0", medians)
    for turn in range(1, ROUNDS + 1):
        placed = _distance(vectors.join(estimate, "group")).select("group", "distance", *RATES)
        limits = staging.table(f"limits_{turn}", placed.groupBy("group").agg(F.percentile_approx("distance", BULK).alias("limit")))
        bulk = placed.join(limits, "group").where("distance <= limit")
        estimate = staging.table(f"estimate_{turn}", _estimate(bulk, BULK_SCALE))
    return estimate


def _groups(sizes: DataFrame) -> DataFrame:
    """``(_lang, _source, group, estimates)`` of each ``(lang, source, n)``.

    ``group`` is the estimate that judges the rows (null if there are too few in
    all), and ``estimates`` are all those that the rows are part of.
    """
    small = F.col("n") < MIN_GROUP
    languages = sizes.groupBy(F.col("lang").alias("_lang")).agg(
        F.sum("n").alias("of_language"), F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).alias("of_small")
    )
    total, least = languages.agg(F.sum("of_language"), F.min("of_language")).first()
    key = lambda level, *columns: F.to_json(F.struct(F.lit(level).alias("level"), *columns))
    own, pool, language, everything = key("source", "lang", "source"), key("small", "lang"), key("language", "lang"), key("all")
    pooled, spoken = F.col("of_small") >= MIN_GROUP, F.col("of_language") >= MIN_GROUP
    group = F.when(~small, own).when(pooled, pool).when(spoken, language).when(F.lit((total or 0) >= MIN_GROUP), everything)
    parts = [
        F.when(~small, own).when(pooled, pool),
        F.when(spoken & ~pooled & (F.col("of_small") > 0), language),
        F.when(F.lit((total or 0) >= MIN_GROUP > (least or 0)), everything),
    ]
    return sizes.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "_lang", F.col("source").alias("_source"), group.alias("group"), F.array_compact(F.array(*parts)).alias("estimates")
    )


def judge(documents: DataFrame, staging: Staging | None = None) -> DataFrame:
    """Each document's counts and whether it is kept.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    windows.  The others are compared with the bulk of their language and
    source (null is a value of its own); groups of fewer than ``MIN_GROUP``
    are judged together with the language's other small ones.  If those are too
    few as well, the bulk of the whole language counts, and for a small language
    that of all documents; only fewer than ``MIN_GROUP`` documents in all are kept
    without a distance.  Returns ``doc_id``, the counts, ``base_failed``,
    ``distance`` (null if not judged) and ``kept``, one row per row of
    ``documents``; an empty table gives no rows.  Other columns are ignored.
    """
    staging = staging or Staging(documents.sparkSession, "quality")
    counted = text_statistics(documents.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = staging.table("counts", counted.withColumn("base_failed", failed).select("*", *(r.alias(n) for r, n in zip(_rates(), RATES))))
    sizes = counted.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    groups = staging.table("groups", _groups(staging.table("sizes", sizes)))
    of_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")) & ~F.col("base_failed")
    grouped = staging.table("vectors", counted.join(groups, of_group, "left").drop("_lang", "_source"))
    estimates = bulk_estimates(grouped.select(F.explode("estimates").alias("group"), *RATES), staging)
    return _distance(grouped.join(estimates, "group", "left")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
