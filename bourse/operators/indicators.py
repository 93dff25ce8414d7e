"""Economic indicator tables: latest values, wide years, changes and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDE_SERIES = [
    ("GDP_GROWTH", "gdp_growth"),
    ("INFLATION", "inflation"),
    ("UNEMPLOYMENT", "unemployment"),
    ("POLICY_RATE", "policy_rate"),
    ("TRADE_BALANCE", "trade_balance"),
]


def latest_values(observations: DataFrame, keys: list[str]) -> DataFrame:
    """One value per key: from the latest fetch, ties to the larger value."""
    return observations.groupBy(*keys).agg(
        F.max_by("value", F.struct("ingestion_time", "value")).alias("value")
    )


def indicator_pivot(grid: DataFrame) -> DataFrame:
    """One row per economy and year with the latest value of each of five series."""
    latest = latest_values(grid, ["country_code", "country", "indicator", "year"])
    return latest.groupBy("country_code", "country", "year").agg(
        *[F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(c) for name, c in WIDE_SERIES]
    )


def indicator_yoy_change(grid: DataFrame) -> DataFrame:
    """Latest value per economy, series and year, with the value of the year before.

    The year before is the previous row of the series when it is exactly one
    year earlier (a window per economy and series, one row per year), so the
    series is not joined with itself.
    """
    latest = latest_values(grid, ["country_code", "indicator", "year"])
    w = Window.partitionBy("country_code", "indicator").orderBy("year")
    before = F.lag(F.struct("year", "value")).over(w)
    out = latest.withColumn("_p", before)
    prev = F.when(F.col("_p.year") == F.col("year") - 1, F.col("_p.value"))
    return out.select("country_code", "indicator", "year", "value", prev.alias("prev_value")).withColumn(
        "change", F.col("value") - F.col("prev_value")
    )


def indicator_gaps(grid: DataFrame) -> DataFrame:
    """Per economy and series: first and last year, years observed and years missing between."""
    years = grid.select("country_code", "indicator", "year").distinct()
    agg = years.groupBy("country_code", "indicator").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_observed"),
        F.collect_set("year").alias("_seen"),
    )
    span = F.sequence(F.col("first_year"), F.col("last_year"))
    missing = F.array_sort(F.array_except(span, F.col("_seen")))
    return agg.select("country_code", "indicator", "first_year", "last_year", "years_observed", missing.alias("missing_years"))
