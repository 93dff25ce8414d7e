"""Point-in-time company data and the studies built on it.

Companies change sector, restate results and drop out.  These functions keep
what was known on each day apart from what became known later, so a study of
the past never uses figures of its future.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import day_start, ratio, valid_number
from bourse.operators.cleaning import copy_key
from bourse.plans.joins import sized_broadcast
from bourse.sources.storage import write_checkpointed

DESCRIPTION = ["company_name", "sector", "industry", "country", "currency"]


def missing_day_ranges(bronze: DataFrame, staging_path: str) -> DataFrame:
    """Runs of trading days on which a ticker lacks a close between its first and last one.

    A trading day is a day with a usable close of any ticker.  Every trading
    day knows its neighbours, so a gap is read off two adjacent days of a
    ticker and no ticker is paired with the whole calendar.  ``staging_path``
    receives the calendar, one row per trading day.
    """
    symbol = F.upper(F.trim("ticker"))
    own = (
        bronze.where(valid_number("bar_close") & (symbol != ""))
        .select(symbol.alias("ticker"), F.to_date("bar_date").alias("day"))
        .distinct()
    )
    in_order = Window.orderBy("day")
    calendar = own.select("day").distinct().select(
        "day",
        F.row_number().over(in_order).cast("long").alias("number"),
        F.lag("day").over(in_order).alias("day_before"),
        F.lead("day").over(in_order).alias("day_after"),
    )
    calendar = write_checkpointed(calendar, staging_path)
    series = Window.partitionBy("ticker").orderBy("day")
    return (
        own.join(sized_broadcast(calendar), "day")
        .select(
            "ticker",
            F.lag("day_after").over(series).alias("start_day"),
            F.col("day_before").alias("end_day"),
            (F.col("number") - F.lag("number").over(series) - 1).alias("missing_days"),
        )
        .where(F.col("missing_days") > 0)
    )


def company_history(companies: DataFrame) -> DataFrame:
    """Dated versions of each company's description.

    A value that a fetch does not report keeps its last reported one.  Fetches
    with equal descriptions in a row form one version, valid from its first
    fetch until the next version begins.
    """
    # NULL orders last, so a described row wins over one that reports nothing.
    smallest = F.min(F.struct(*[f for c in DESCRIPTION for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    fetches = companies.groupBy("ticker", "ingestion_time").agg(smallest.alias("d"))
    series = Window.partitionBy("ticker").orderBy("ingestion_time")
    known = fetches.select(
        "ticker", "ingestion_time", *[F.last(f"d.{c}", ignorenulls=True).over(series).alias(c) for c in DESCRIPTION]
    )
    described = F.struct(*DESCRIPTION)
    # A struct is never NULL itself, so only the first fetch has no predecessor.
    changed = ~described.eqNullSafe(F.lag(described).over(series))
    versions = known.withColumn("changed", changed.cast("long")).withColumn("version", F.sum("changed").over(series))
    runs = versions.groupBy("ticker", "version", *DESCRIPTION).agg(
        F.min("ingestion_time").alias("valid_from"), F.count(F.lit(1)).alias("fetches")
    )
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("version"))
    return runs.select("ticker", "version", *DESCRIPTION, "valid_from", following.alias("valid_to"), "fetches")


def _annual_lines(statements: DataFrame) -> DataFrame:
    """Usable annual values, with line names that ignore letter case and spaces."""
    return statements.where((F.col("period_type") == "annual") & valid_number("value")).select(
        "ticker", "period_end", "fetched_at", "value", F.lower(F.replace("metric", F.lit(" "), F.lit(""))).alias("line")
    )


def financial_ratios(statements: DataFrame, history: DataFrame) -> DataFrame:
    """Yearly margin, return on equity and debt ratio per company, beside its sector's median margin."""

    def latest(line: str):
        return F.max(F.when(F.col("line") == line, F.struct("fetched_at", "value")))["value"]

    values = _annual_lines(statements).groupBy("ticker", "period_end").agg(
        latest("netincome").alias("income"),
        latest("totalrevenue").alias("revenue"),
        latest("stockholdersequity").alias("equity"),
        latest("totaldebt").alias("debt"),
    )
    current = history.where(F.col("valid_to").isNull()).select("ticker", "sector")
    rows = values.join(current, "ticker", "left").select(
        "ticker",
        "period_end",
        "sector",
        F.year("period_end").alias("year"),
        ratio("income", "revenue").alias("net_margin"),
        ratio("income", "equity").alias("return_on_equity"),
        ratio("debt", "equity").alias("debt_to_equity"),
    )
    medians = rows.where(F.col("sector").isNotNull()).groupBy("sector", "year").agg(
        F.median("net_margin").alias("sector_margin")
    )
    return rows.join(medians, ["sector", "year"], "left").select(
        "ticker", "period_end", "sector", "net_margin", "return_on_equity", "debt_to_equity", "sector_margin"
    )


PANEL_LINES = {"total_revenue": "totalrevenue", "net_income": "netincome", "diluted_eps": "dilutedeps"}


def research_panel(silver: DataFrame, history: DataFrame, statements: DataFrame) -> DataFrame:
    """Each silver row with the sector and annual results that were known on its date.

    Prices, company versions and statement lines of a ticker are laid on one
    time line; a price row takes the newest version and the best line so far.
    That is one shuffle and one pass per ticker instead of range joins.
    """
    bars = silver.select("ticker", F.col("date").alias("at"), F.struct("close_price", "daily_return").alias("bar"))
    versions = history.select("ticker", F.col("valid_from").alias("at"), F.struct("sector").alias("company"))
    lines = (
        _annual_lines(statements)
        .where(F.col("line").isin(*PANEL_LINES.values()))
        .select("ticker", F.col("fetched_at").alias("at"), "line", F.struct("period_end", "fetched_at", "value").alias("result"))
    )
    events = bars.unionByName(versions, allowMissingColumns=True).unionByName(lines, allowMissingColumns=True)
    # What is known at the very time of a bar counts, so bars come last among equal times.
    so_far = (
        Window.partitionBy("ticker")
        .orderBy("at", F.col("bar").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = events.select(
        "ticker",
        "at",
        "bar",
        F.last("company", ignorenulls=True).over(so_far).alias("company"),
        *[F.max(F.when(F.col("line") == line, F.col("result"))).over(so_far).alias(name) for name, line in PANEL_LINES.items()],
    )
    return known.where(F.col("bar").isNotNull()).select(
        "ticker",
        F.col("at").alias("date"),
        "bar.close_price",
        "bar.daily_return",
        "company.sector",
        *[F.col(name)["value"].alias(name) for name in PANEL_LINES],
    )


def watchlist_risk(members: DataFrame, silver: DataFrame, periods: int = 252, tail: int = 20) -> DataFrame:
    """Value-at-risk and expected shortfall of each watchlist as an equal-weighted portfolio.

    ``members`` has one row per list and ticker with its start date.  The tail
    is the worst one in ``tail`` of a list's daily returns, rounded up.  A list
    has at most one return per trading day, so its returns are sorted as one array.
    """
    started = F.col("start_date").isNull() | (F.col("date") >= F.col("start_date").cast("timestamp_ntz"))
    daily = (
        silver.where(F.col("daily_return").isNotNull())
        .select("ticker", "date", "daily_return")
        .join(sized_broadcast(members.select("list_name", "ticker", "start_date")), "ticker")
        .where(started)
        .groupBy("list_name", "date")
        .agg(F.avg("daily_return").alias("r"))
    )
    lists = daily.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("r").alias("mean_return"),
        (F.stddev_samp("r") * math.sqrt(periods) * 100).alias("volatility"),
        F.sort_array(F.collect_list("r")).alias("returns"),
    )
    k = F.ceil(F.col("n_days") / tail).cast("int")
    worst = F.slice("returns", F.lit(1), k)
    return lists.select(
        "list_name",
        "n_days",
        "mean_return",
        "volatility",
        (-F.element_at("returns", k)).alias("value_at_risk"),
        (-F.aggregate(worst, F.lit(0.0), lambda total, r: total + r) / k).alias("expected_shortfall"),
    )


def momentum_backtest(silver: DataFrame, staging_path: str, k: int = 10, lookback: int = 6) -> DataFrame:
    """Monthly returns of a portfolio that holds the ``k`` tickers with the best past growth.

    A month's holdings follow from closes before it.  The limit on the rank is
    applied before the shuffle by month, so each task sends at most ``k``
    tickers of a month.  ``staging_path`` receives the closes by month.
    """
    month_number = (F.year("date") * 12 + F.month("date") - 1).alias("m")
    closes = (
        silver.where((F.col("close_price") > 0) & (F.col("close_price") < float("inf")))
        .groupBy("ticker", month_number)
        .agg(F.max_by("close_price", "date").alias("close"))
    )
    closes = write_checkpointed(closes, f"{staging_path}/closes")
    series = Window.partitionBy("ticker").orderBy("m")

    def close_at(months: int):
        return F.max("close").over(series.rangeBetween(months, months))

    scored = closes.select(
        "ticker",
        (F.col("m") + 1).alias("m"),
        (F.col("close") / close_at(-lookback)).alias("score"),
        F.coalesce(close_at(1) / F.col("close") - 1, F.lit(0.0)).alias("r"),
    ).where(F.col("score").isNotNull())
    traded = closes.select("m").distinct()
    best = Window.partitionBy("m").orderBy(F.desc("score"), "ticker")
    held = scored.join(F.broadcast(traded), "m", "left_semi").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    stayed = F.coalesce(F.lag("m").over(series) == F.col("m") - 1, F.lit(False))
    months = held.withColumn("new", (~stayed).cast("double")).groupBy("m").agg(
        F.count(F.lit(1)).alias("holdings"), F.avg("r").alias("month_return"), F.avg("new").alias("turnover")
    )
    # One row per calendar month from here on.
    return months.select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "holdings",
        "month_return",
        "turnover",
        F.product(1 + F.col("month_return")).over(Window.orderBy("m")).alias("growth"),
    )


EVENT_DAYS = (-5, 20)


def results_reaction(silver: DataFrame, statements: DataFrame, benchmark: str, staging_path: str) -> DataFrame:
    """Mean return above the benchmark's around the day annual results become known, after better and worse results.

    Results are better or worse than those of the ticker's year before, by net
    income as first reported.  Day 0 is the ticker's first row on or after the
    day of the fetch.  Results and prices of a ticker lie on one time line, on
    which every price row learns its number and every result the number of the
    row that follows; only the rows around an event are then repeated for it.
    ``staging_path`` receives the benchmark's returns, one row per trading day.
    """
    first, last = EVENT_DAYS
    reported = (
        _annual_lines(statements)
        .where(F.col("line") == "netincome")
        .groupBy("ticker", "period_end")
        .agg(F.min(F.struct("fetched_at", (-F.col("value")).alias("loss"))).alias("r"))
        .select("ticker", "period_end", F.to_date("r.fetched_at").alias("known"), (-F.col("r.loss")).alias("income"))
    )
    before = F.lag("income").over(Window.partitionBy("ticker").orderBy("period_end"))
    outcome = F.when(F.col("income") > before, "better").when(F.col("income") < before, "worse")
    events = reported.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select("ticker", F.col("known").alias("day"), "outcome")

    market = silver.where(F.col("ticker") == benchmark).select(F.to_date("date").alias("day"), F.col("daily_return").alias("market"))
    market = sized_broadcast(write_checkpointed(market, staging_path))
    bars = silver.select("ticker", F.to_date("date").alias("day"), "daily_return").join(market, "day", "left")
    bars = bars.select("ticker", "day", F.struct((F.col("daily_return") - F.col("market")).alias("above")).alias("bar"))
    # An event stands before the bar of its own day, which it counts as day 0.
    order = Window.partitionBy("ticker").orderBy("day", F.col("bar").isNotNull())
    line = bars.unionByName(events, allowMissingColumns=True)
    line = line.withColumn("number", F.count("bar").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    line = line.withColumn("total", F.count("bar").over(Window.partitionBy("ticker")))
    # Event rows have counted the bars before them, so day 0 has the next number.
    whole = (F.col("number") + 1 + first >= 1) & (F.col("number") + 1 + last <= F.col("total"))
    starts = line.where(F.col("outcome").isNotNull() & whole).select("ticker", "outcome", (F.col("number") + 1).alias("zero"))
    days = starts.withColumn("day_offset", F.explode(F.sequence(F.lit(first), F.lit(last))))
    days = days.select("ticker", "outcome", "day_offset", (F.col("zero") + F.col("day_offset")).alias("number"))
    numbered = line.where(F.col("bar").isNotNull()).select("ticker", "number", "bar.above")
    means = days.join(numbered, ["ticker", "number"]).groupBy("outcome", "day_offset").agg(
        F.count(F.lit(1)).alias("events"), F.avg("above").alias("abnormal_return")
    )
    so_far = Window.partitionBy("outcome").orderBy("day_offset")
    return means.withColumn("cumulative_return", F.sum(F.coalesce("abnormal_return", F.lit(0.0))).over(so_far))


def volume_revisions(bronze: DataFrame) -> DataFrame:
    """Each month's dollar volume as it was known after every later month, as late and restated bars arrived.

    A copy of a bar matters from the age at which it arrived.  Of the copies
    that arrived at one age only the winning one can count, so a bar adds to a
    month's volume once for each age at which it was restated: the new value
    less the one it replaces.  Running totals then give every age.
    """
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    rows = bronze.where(F.col("ticker").isNotNull()).select("*", day_start("bar_date").alias("date"))
    latest = rows.agg(F.max(month_number("ingestion_time"))).first()[0]
    # A copy loaded before its own month ended is known at age 0.
    age = F.greatest(F.lit(0), month_number("ingestion_time") - month_number("date")).alias("age")
    copies = rows.select("*", age).groupBy("ticker", "date", "age").agg(F.max(copy_key()).alias("copy"))
    by_age = Window.partitionBy("ticker", "date").orderBy("age")
    value = F.col("best.bar_close") * F.col("best.bar_volume")
    known = copies.withColumn("best", F.max("copy").over(by_age)).select(
        "ticker", "date", F.trunc("date", "month").alias("month"), "age", value.alias("value")
    )
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    before = F.lag("value").over(by_age)
    steps = known.select(
        "month",
        "age",
        (zero(F.col("value")) - zero(before)).alias("change"),
        (F.col("value").isNotNull().cast("long") - before.isNotNull().cast("long")).alias("more_days"),
    )
    changes = steps.groupBy("month", "age").agg(F.sum("change").alias("change"), F.sum("more_days").alias("more_days"))
    # One row per month and age, a table of the calendar's size.
    greatest = F.greatest(F.lit(0), F.lit(latest) - month_number("month"))
    every_age = changes.select("month").distinct().withColumn("age", F.explode(F.sequence(F.lit(0), greatest)))
    so_far = Window.partitionBy("month").orderBy("age")
    totals = every_age.join(changes, ["month", "age"], "left").select(
        "month",
        "age",
        F.coalesce(F.sum("more_days").over(so_far), F.lit(0)).alias("ticker_days"),
        zero(F.sum("change").over(so_far)).alias("dollar_volume"),
    )
    last = F.last("dollar_volume").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.withColumn("share_of_latest", ratio(F.col("dollar_volume"), last))
