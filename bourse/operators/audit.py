"""Checks and reports over the landed and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import valid_number
from bourse.operators import ingest
from bourse.operators.statements import canonical_metric_names, metric_key
from bourse.plans.joins import sized_broadcast

PREVIEW_ORDER = [
    "ticker",
    "bar_date",
    "ingestion_time",
    "bar_open",
    "bar_high",
    "bar_low",
    "bar_close",
    "adj_close",
    "bar_volume",
]


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first n rows in a fixed order (ascending, NULL last; NaN sorts above numbers)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in (order or PREVIEW_ORDER)]).limit(n)


def metric_catalog(statements: DataFrame) -> DataFrame:
    """Distinct metric names as landed, sorted with NULL last."""
    return statements.select("metric").distinct().orderBy(F.asc_nulls_last("metric"))


def load_audit(prices: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per loader day: rows, tickers, bar day range and late rows."""
    late = F.col("ingestion_time") > F.col("bar_date") + F.expr(f"INTERVAL {late_hours} HOURS")
    return prices.groupBy(F.to_date("ingestion_time").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ticker").alias("tickers"),
        F.min(F.to_date("bar_date")).alias("first_bar_day"),
        F.max(F.to_date("bar_date")).alias("last_bar_day"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def duplicate_bars(prices: DataFrame) -> DataFrame:
    """Ticker-days landed more than once, with loads and distinct closes."""
    rows = prices.where(F.col("ticker").isNotNull()).withColumn("day", F.to_date("bar_date"))
    agg = rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("ingestion_time")).cast("long").alias("loads"),
        F.size(F.collect_set(F.when(valid_number("bar_close"), F.col("bar_close")))).cast("long").alias("closes"),
        F.min("ingestion_time").alias("first_ingested"),
        F.max("ingestion_time").alias("last_ingested"),
    )
    return agg.where(F.col("copies") > 1)


def late_bars(prices: DataFrame, late_days: int = 3) -> DataFrame:
    """Ticker-days whose first copy landed more than ``late_days`` days after the day."""
    rows = prices.where(F.col("ticker").isNotNull()).withColumn("day", F.to_date("bar_date"))
    first = rows.groupBy("ticker", "day").agg(F.min("ingestion_time").alias("first_ingested"))
    cutoff = F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_days * 24} HOURS")
    return first.where(F.col("first_ingested") > cutoff).select(
        "ticker", "day", "first_ingested", F.datediff(F.to_date("first_ingested"), F.col("day")).alias("delay_days")
    )


def unmatched_tickers(silver: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers with prices but no company, and companies without prices.

    Both sides are tagged and stacked, then grouped once by ticker (combined
    map-side), instead of two aggregates and a full outer join.
    """
    priced = silver.select("ticker", F.lit(1).alias("_bar"), F.lit(0).alias("_profile"))
    profiled = companies.select("ticker", F.lit(0).alias("_bar"), F.lit(1).alias("_profile"))
    sides = priced.unionByName(profiled).groupBy("ticker").agg(
        F.sum("_bar").cast("long").alias("bars"), F.max("_profile").alias("_profiled")
    )
    side = F.when(F.col("_profiled") == 0, F.lit("prices_only")).when(F.col("bars") == 0, F.lit("profile_only"))
    return sides.select("ticker", side.alias("side"), "bars").where(F.col("side").isNotNull())


def unused_days(dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Date-dimension days that no fact row uses."""
    used = fact.select("date_key").distinct()
    return dates.join(sized_broadcast(used), "date_key", "left_anti").select("date_key", "full_date")


# Data-quality report ------------------------------------------------------------


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule with its failing rows and the table's rows, from a single aggregate pass."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(cond, F.lit(1))).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)],
    )
    checks = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(f"_r{i}").alias("n")) for i, (name, _) in enumerate(rules)]
    )
    return agg.select(F.explode(checks).alias("c"), "_total").select(
        F.lit(table).alias("table_name"), "c.check_name", F.col("c.n").alias("failing_rows"), F.col("_total").alias("total_rows")
    )


def _repeat_count(df: DataFrame, table: str, check: str, keys: list[Column]) -> DataFrame:
    """Rows beyond the first of each key: copies are counted per key (combined map-side), then summed."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("failing_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failing_rows", "total_rows")


def data_quality_report(
    bars: DataFrame, profiles: DataFrame, statements: DataFrame, pages: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Failing rows per landed table and check, with the table's rows and the failing share.

    Row rules come from the loaders (bar validation, profile parsing, page
    records) plus tidiness checks (a metric spelled otherwise than its most
    frequent spelling, a ticker not upper case and trimmed); repeat checks count rows beyond the
    first of each key, such as a bar landed again or a batch landed twice.
    Every part is an aggregate, so the report costs one pass per rule set and
    one grouped pass per repeat check, whatever the skew of the keys.
    """
    t = F.col("ticker")
    names = canonical_metric_names(statements).select("metric_key", F.col("metric").alias("_canonical"))
    keyed = statements.withColumn("metric_key", metric_key("metric")).join(sized_broadcast(names), "metric_key", "left")
    parts = [
        _rule_counts(bars, "price_bars", ingest.bar_rules()),
        _repeat_count(bars, "price_bars", "repeated_bar_copy", [F.col("ticker"), F.to_date("bar_date")]),
        _repeat_count(bars, "price_bars", "exact_duplicate_row", [F.col(c) for c in bars.columns]),
        _rule_counts(profiles, "company_profiles", ingest.profile_rules()),
        _repeat_count(profiles, "company_profiles", "exact_duplicate_row", [F.col(c) for c in profiles.columns]),
        _rule_counts(
            keyed,
            "statement_lines",
            [
                ("missing_value", ~valid_number("value")),
                ("noncanonical_metric", F.coalesce(F.col("metric") != F.col("_canonical"), F.lit(False))),
            ],
        ),
        _repeat_count(
            statements,
            "statement_lines",
            "repeated_line",
            [F.col("ticker"), F.col("period_end"), F.col("period_type"), metric_key("metric")],
        ),
        _rule_counts(
            ingest.page_records(pages), "indicator_pages", [("page_without_records", F.col("records").isNull())]
        ),
        _repeat_count(
            pages, "indicator_pages", "repeated_page", [F.col("country_code"), F.col("indicator_code"), F.col("page")]
        ),
        _rule_counts(
            watchlist,
            "watchlist",
            [("untidy_ticker", F.coalesce(t != F.upper(F.trim(t)), F.lit(False)))],
        ),
        _repeat_count(watchlist, "watchlist", "repeated_entry", [F.col("list_name"), F.col("ticker")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.when(F.col("total_rows") > 0, F.col("failing_rows") / F.col("total_rows"))
    return out.withColumn("failing_share", share)
