"""Financial statement lines: metric names as landed, and latest values per line item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import nan_to_null, valid_number
from bourse.plans.joins import sized_broadcast


def metric_key(metric) -> Column:
    """Spelling-insensitive metric name: lower case with all white space removed."""
    return F.lower(F.regexp_replace(F.col(metric) if isinstance(metric, str) else metric, r"\s", ""))


def canonical_metric_names(statements: DataFrame) -> DataFrame:
    """Per metric key, its most frequent spelling (ties to the smallest by code point)."""
    spellings = (
        statements.where(F.col("metric").isNotNull())
        .groupBy(metric_key("metric").alias("metric_key"), "metric")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # One row per distinct spelling: a small table.
    w = Window.partitionBy("metric_key").orderBy(F.desc("_n"), F.asc("metric"))
    return spellings.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("metric_key", "metric")


def latest_values(statements: DataFrame) -> DataFrame:
    """One row per ticker, period and metric key with the value of the latest fetch.

    Among the fetches of a line item, the latest with a usable value (not NULL
    or NaN) wins, ties to the larger value; ``versions`` counts its distinct
    usable values, so a restated line has more than one.
    """
    keyed = statements.withColumn("metric_key", metric_key("metric")).where(F.col("metric_key").isNotNull())
    ok = valid_number("value")
    winner = F.max_by(
        F.struct(nan_to_null("value").alias("value"), "currency", "fetched_at"),
        F.struct(ok.alias("ok"), "fetched_at", F.when(ok, F.col("value")).alias("v")),
    )
    agg = keyed.groupBy("ticker", "period_end", "period_type", "metric_key").agg(
        winner.alias("w"),
        F.size(F.collect_set(F.when(ok, F.col("value")))).cast("long").alias("versions"),
        F.size(F.collect_set("metric")).cast("long").alias("spellings"),
    )
    names = canonical_metric_names(statements)
    return agg.join(sized_broadcast(names), "metric_key", "left").select(
        "ticker",
        "period_end",
        "period_type",
        "metric_key",
        "metric",
        F.col("w.value").alias("value"),
        F.col("w.currency").alias("currency"),
        F.col("w.fetched_at").alias("fetched_at"),
        "versions",
        "spellings",
    )


def statement_growth(latest: DataFrame) -> DataFrame:
    """Each statement line's value against the same line of the previous period.

    ``latest`` holds one value per ticker, period and metric key (as from
    ``latest_values``).  Within a ticker, period type and metric key, periods
    follow their end dates; ``change`` is the value minus the previous
    period's, and ``growth`` is the change over the previous value's size, so
    a loss that narrows grows (NULL when the previous value is 0 or missing).
    Missing values are not filled: the period after a gap compares with NULL.
    A series holds one row per reported period, so windows stay small.
    """
    w = Window.partitionBy("ticker", "period_type", "metric_key").orderBy("period_end")
    prev = F.lag("value").over(w)
    out = latest.select(
        "ticker",
        "period_type",
        "metric_key",
        "metric",
        "period_end",
        "value",
        F.lag("period_end").over(w).alias("prev_period_end"),
        prev.alias("prev_value"),
    )
    change = F.col("value") - F.col("prev_value")
    return out.withColumn("change", change).withColumn(
        "growth", F.when(F.col("prev_value") != 0, change / F.abs(F.col("prev_value")))
    )
