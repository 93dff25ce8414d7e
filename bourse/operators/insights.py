"""Analyses over silver prices, the analysis view and the economy tables.

Per-ticker summaries are aggregates (combined map-side before the shuffle);
windows run per ticker over silver rows, at most one row per trading day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.columns import days_since_epoch, growth
from bourse.operators.indicators import latest_values
from bourse.plans.joins import sized_broadcast
from bourse.sources.storage import write_checkpointed

MACRO_SERIES = [("GDP_GROWTH", "gdp_growth"), ("INFLATION", "inflation"), ("UNEMPLOYMENT", "unemployment")]


def _first_last_close() -> list[Column]:
    """Aggregates: dates and closes of the earliest and latest non-null close."""
    has = F.col("close_price").isNotNull()
    d = F.when(has, F.col("date"))
    return [
        F.min(d).alias("first_date"),
        F.min_by("close_price", d).alias("first_close"),
        F.max(d).alias("last_date"),
        F.max_by("close_price", d).alias("last_close"),
    ]


def total_returns(silver: DataFrame) -> DataFrame:
    """Per ticker: first and last available close and the total return between them."""
    return (
        silver.groupBy("ticker")
        .agg(*_first_last_close())
        .withColumn("total_return", growth("last_close", "first_close"))
    )


def best_performers(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k tickers with the highest total return (ties by ticker), ranked 1..k."""
    top = (
        total_returns(silver)
        .where(F.col("total_return").isNotNull())
        .orderBy(F.desc("total_return"), F.asc("ticker"))
        .limit(k)
    )
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("total_return"), F.asc("ticker"))).cast("int")
    return top.select(
        rank.alias("rank"), "ticker", "first_date", "first_close", "last_date", "last_close", "total_return"
    )


def rebased_trends(silver: DataFrame) -> DataFrame:
    """Each close indexed to 100 at the ticker's first available close."""
    whole = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has = F.col("close_price").isNotNull()
    base = F.first(F.when(has, F.struct("date", "close_price")), ignorenulls=True).over(whole)
    out = silver.withColumn("_base", base)
    rebased = F.when(
        (F.col("date") >= F.col("_base.date")) & (F.col("_base.close_price") != 0),
        F.col("close_price") / F.col("_base.close_price") * 100,
    )
    return out.select("ticker", "date", "close_price", rebased.alias("rebased_close"))


def _compounded(r: str = "daily_return") -> Column:
    """Product of (1 + r) over non-null returns, minus 1; NULL when there are none."""
    return F.product(1 + F.col(r)) - 1


def yearly_ticker_stats(vol: DataFrame) -> DataFrame:
    """Per ticker and year: compounded return, mean volatility and trading days."""
    return vol.groupBy("ticker", F.year("date").alias("year")).agg(
        _compounded().alias("yearly_return"),
        F.avg("rolling_volatility").alias("avg_volatility"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def monthly_returns(silver: DataFrame) -> DataFrame:
    """Per ticker, year and month: compounded return and trading days."""
    return silver.groupBy("ticker", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        _compounded().alias("month_return"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def macro_table(economy: DataFrame, country_code: str = "GBR") -> DataFrame:
    """One row per year with the latest GDP growth, inflation and unemployment values."""
    latest = latest_values(economy.where(F.col("country_code") == country_code), ["indicator", "year"])
    return latest.groupBy("year").agg(
        *[F.max(F.when(F.col("indicator") == name, F.col("value"))).alias(col) for name, col in MACRO_SERIES]
    )


def macro_performance(yearly: DataFrame, economy: DataFrame) -> DataFrame:
    """Yearly ticker stats beside that year's economic indicators."""
    macro = macro_table(economy)
    return yearly.join(sized_broadcast(macro.withColumn("year", F.col("year").cast("int"))), "year", "left").select(
        "ticker", "year", "yearly_return", "avg_volatility", *[c for _, c in MACRO_SERIES]
    )


def macro_sensitivity(performance: DataFrame) -> DataFrame:
    """Per ticker and indicator: pairs, correlation and slope of yearly return on the indicator."""
    pairs = performance.select(
        "ticker",
        "yearly_return",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("indicator"), F.col(col).alias("x"))
                    for name, col in MACRO_SERIES
                ]
            )
        ).alias("p"),
    ).select("ticker", "p.indicator", F.col("p.x").alias("x"), F.col("yearly_return").alias("y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = pairs.groupBy("ticker", "indicator").agg(
        F.count(F.when(both, F.lit(1))).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(
        "ticker",
        "indicator",
        "n",
        F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
        F.when(ok, F.col("_cov") / F.col("_vx")).alias("slope"),
    )


def macro_resilience(performance: DataFrame, economy: DataFrame) -> DataFrame:
    """Mean yearly return in years when GDP growth fell, against the other years."""
    gdp = macro_table(economy).select(F.col("year").cast("int").alias("year"), "gdp_growth")
    # The macro table holds one row per calendar year, so this unpartitioned window is small.
    before = F.lag(F.struct("year", "gdp_growth")).over(Window.orderBy("year"))
    years = gdp.withColumn("_prev", before).where(
        (F.col("_prev.year") == F.col("year") - 1)
        & F.col("gdp_growth").isNotNull()
        & F.col("_prev.gdp_growth").isNotNull()
    )
    years = years.select("year", (F.col("gdp_growth") < F.col("_prev.gdp_growth")).alias("down"))
    rows = performance.join(sized_broadcast(years), "year", "left")
    used = F.col("down").isNotNull() & F.col("yearly_return").isNotNull()
    down, other = used & F.col("down"), used & ~F.col("down")
    return rows.groupBy("ticker").agg(
        F.avg(F.when(down, F.col("yearly_return"))).alias("avg_return_down"),
        F.avg(F.when(other, F.col("yearly_return"))).alias("avg_return_other"),
        F.count(F.when(down, F.lit(1))).alias("years_down"),
        F.count(F.when(other, F.lit(1))).alias("years_other"),
    )


def company_scorecard(companies: DataFrame, vol: DataFrame) -> DataFrame:
    """Company fundamentals beside total return, mean volatility and dollar volume."""
    both = F.col("close_price").isNotNull() & F.col("volume").isNotNull()
    per_ticker = vol.groupBy("ticker").agg(
        *_first_last_close(),
        F.avg("rolling_volatility").alias("avg_volatility"),
        F.coalesce(F.sum(F.when(both, F.col("close_price") * F.col("volume"))), F.lit(0.0)).alias("dollar_volume"),
    )
    joined = companies.join(per_ticker, "ticker", "left")
    return joined.select(
        "company_key",
        "ticker",
        "company_name",
        "sector",
        "market_cap",
        "pe_ratio",
        "dividend_yield",
        growth("last_close", "first_close").alias("total_return"),
        "avg_volatility",
        F.coalesce("dollar_volume", F.lit(0.0)).alias("dollar_volume"),
    )


def peak_events(vol: DataFrame) -> DataFrame:
    """Per ticker: the day of peak volatility and of the largest return (earliest on ties)."""
    day = days_since_epoch("date")

    def peak(c: str) -> Column:
        return F.max_by(F.col("date"), F.when(F.col(c).isNotNull(), F.struct(F.col(c), -day)))

    return vol.groupBy("ticker").agg(
        peak("rolling_volatility").alias("peak_vol_date"),
        F.max("rolling_volatility").alias("peak_volatility"),
        peak("daily_return").alias("best_return_date"),
        F.max("daily_return").alias("best_return"),
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Per ticker: the largest fall from a running peak close, with peak and trough dates."""
    rows = silver.where(F.col("close_price") > 0).select("ticker", "date", "close_price")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    day = days_since_epoch("date")
    # The running peak, and the earliest date on which it was reached.
    peak = F.max(F.struct(F.col("close_price").alias("p"), (-day).alias("neg_day"), F.col("date").alias("d"))).over(w)
    rows = rows.withColumn("_peak", peak).withColumn("_dd", 1 - F.col("close_price") / F.col("_peak.p"))
    worst = F.max_by(F.struct("date", F.col("_peak.d").alias("peak_date")), F.struct("_dd", -day))
    agg = rows.groupBy("ticker").agg(F.max("_dd").alias("max_drawdown"), worst.alias("_w"))
    fell = F.col("max_drawdown") > 0
    return agg.select(
        "ticker",
        "max_drawdown",
        F.when(fell, F.col("_w.peak_date")).alias("peak_date"),
        F.when(fell, F.col("_w.date")).alias("trough_date"),
    )


def return_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ticker: count of returns and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` merges fixed-size sketches, so the work per ticker
    does not grow with a skewed ticker; accuracy 10000 keeps the rank error
    near 0.01% of the count.
    """
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    out = silver.groupBy("ticker").agg(F.count("daily_return").alias("n_returns"), q.alias("_q"))
    return out.where(F.col("n_returns") >= 1).select(
        "ticker", "n_returns", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


def sector_daily_returns(view: DataFrame) -> DataFrame:
    """Per sector and day: mean return, tickers with a return, and dollar volume."""
    has = F.col("daily_return").isNotNull()
    return view.groupBy("sector", "date").agg(
        F.avg("daily_return").alias("avg_return"),
        F.countDistinct(F.when(has, F.col("ticker"))).alias("tickers"),
        F.coalesce(F.sum("dollar_volume"), F.lit(0.0)).alias("dollar_volume"),
    )


def watchlist_members(watchlist: DataFrame) -> DataFrame:
    """One row per list and ticker with its earliest start date, NULL if any entry has none."""
    return watchlist.groupBy("list_name", "ticker").agg(
        F.when(F.max(F.col("start_date").isNull().cast("int")) == 1, F.lit(None).cast("date"))
        .otherwise(F.min("start_date"))
        .alias("start_date")
    )


def watchlist_performance(watchlist: DataFrame, silver: DataFrame) -> DataFrame:
    """Per list and ticker: return from the list's start date to the latest close."""
    entries = watchlist_members(watchlist)
    prices = silver.select(F.col("ticker").alias("_ticker"), "date", "close_price")
    # The start date belongs to the join condition: an entry whose bars all precede it keeps its row.
    on = (F.col("ticker") == F.col("_ticker")) & (
        F.col("start_date").isNull() | (F.col("date") >= F.col("start_date").cast("timestamp_ntz"))
    )
    joined = entries.join(prices, on, "left")
    agg = joined.groupBy("list_name", "ticker", "start_date").agg(*_first_last_close())
    return agg.select(
        "list_name",
        "ticker",
        "start_date",
        "first_close",
        "last_close",
        growth("last_close", "first_close").alias("total_return"),
    )


def _long_only(risks: DataFrame, wanted: str, market_variance: float, rounds: int = 60) -> Column:
    """Weights, before scaling, that solve ``covariance x weights = wanted`` for every ticker held, none below zero.

    With one common factor, covariance = own variance on the diagonal + market
    variance x beta x beta.  Then a ticker's weight is
    ``max(0, wanted - beta x c) / own variance``, where ``c``, the portfolio's
    market variance per beta, is one number for all.  It is the root of a
    falling, piecewise linear function: each round is one aggregate over the
    tickers, a Newton step that falls back to halving the bracket.
    """
    low, high, c = -math.inf, math.inf, 0.0
    for _ in range(rounds):
        rest = F.col(wanted) - F.col("beta") * c
        beta, own = F.when(rest > 0, F.col("beta")), F.col("own_variance")
        pull, slope = risks.agg(
            F.coalesce(F.sum(beta * F.col(wanted) / own), F.lit(0.0)), F.coalesce(F.sum(beta * beta / own), F.lit(0.0))
        ).first()
        following = market_variance * pull / (1 + market_variance * slope)
        if abs(following - c) <= 1e-12 * max(abs(c), abs(following)):
            break
        low, high = (c, high) if following > c else (low, c)
        c = following if low < following < high else (low + high) / 2
    return F.greatest(F.lit(0.0), F.col(wanted) - F.col("beta") * c) / F.col("own_variance")


def ticker_risks(prices: DataFrame, staging_path: str) -> tuple[DataFrame, float]:
    """Per ticker its mean return, variance, beta to the market and variance of its own, and the market's variance.

    The market's return on a day is the mean over all tickers with one.
    ``staging_path`` receives the tickers' figures.
    """
    returns = prices.where(F.col("ticker").isNotNull() & F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    market = write_checkpointed(returns.groupBy("date").agg(F.avg("daily_return").alias("market")), f"{staging_path}/market")
    variance = market.agg(F.var_samp("market")).first()[0] or 0.0
    per = returns.join(sized_broadcast(market), "date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("daily_return").alias("mean_return"),
        F.var_samp("daily_return").alias("variance"),
        F.var_samp("market").alias("_market"),
        F.covar_samp("daily_return", "market").alias("_together"),
    )
    # Relative to the market on the ticker's own days; a flat market moves nobody.
    beta = F.when(F.col("_market") > 0, F.col("_together") / F.col("_market")).otherwise(0.0)
    # A ticker that is the market keeps a little risk of its own, so that it can be weighed.
    own = F.greatest(F.col("variance") - beta * F.col("_together"), F.col("variance") * 1e-6)
    risks = per.where(F.col("variance") > 0).select("ticker", "n_returns", "mean_return", "variance", beta.alias("beta"), own.alias("own_variance"))
    return write_checkpointed(risks, f"{staging_path}/risks"), variance


def portfolio_weights(prices: DataFrame, staging_path: str, periods: int = 252) -> DataFrame:
    """Long-only portfolio weights, one row per ticker, from the mean and joint risk of its daily returns.

    Tickers move together as far as they move with the market (a one-factor
    covariance), so two that do share the weight that one would get.
    ``minimum_variance_weight`` gives the least risky portfolio,
    ``mean_variance_weight`` the one with the most mean return for its risk
    (zero for all when no ticker has a positive mean), and
    ``risk_parity_weight`` is proportional to 1 / volatility.  Each sums to 1
    over the tickers whose returns vary.
    """
    risks, market_variance = ticker_risks(prices, staging_path)
    risks = risks.withColumn("one", F.lit(1.0))
    raw = {
        "risk_parity_weight": 1 / F.sqrt("variance"),
        "minimum_variance_weight": _long_only(risks, "one", market_variance),
        "mean_variance_weight": _long_only(risks, "mean_return", market_variance),
    }
    totals = risks.agg(*(F.sum(w).alias(name) for name, w in raw.items())).first()
    return risks.select(
        "ticker",
        "n_returns",
        (F.col("mean_return") * periods).alias("annual_return"),
        (F.sqrt("variance") * math.sqrt(periods)).alias("annual_volatility"),
        "beta",
        *((w / totals[name] if totals[name] else F.lit(0.0)).alias(name) for name, w in raw.items()),
    )


def liquidity_trend(silver: DataFrame, window: int = 20) -> DataFrame:
    """Per ticker and day: dollar volume, its average over the last ``window`` rows, and the change.

    ``avg_dollar_volume`` is defined once all ``window`` rows of the frame
    have a dollar volume (close and volume present), like the volatility
    guard.  ``prior_avg_dollar_volume`` is the same figure ``window`` rows
    earlier, so the two frames do not overlap, and ``liquidity_change`` is
    their ratio minus 1: a falling value marks liquidity drying up.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    frame = w.rowsBetween(-(window - 1), 0)
    dv = F.col("close_price") * F.col("volume")
    out = silver.select("ticker", "date", dv.alias("dollar_volume"))
    full = F.count("dollar_volume").over(frame) == window
    out = out.withColumn("avg_dollar_volume", F.when(full, F.avg("dollar_volume").over(frame)))
    out = out.withColumn("prior_avg_dollar_volume", F.lag("avg_dollar_volume", window).over(w))
    return out.withColumn("liquidity_change", growth("avg_dollar_volume", "prior_avg_dollar_volume"))


def benchmark_beta(silver: DataFrame, benchmark: str, staging_path: str, min_days: int = 30) -> DataFrame:
    """Per ticker: beta and correlation of daily returns against the benchmark ticker's.

    Only days on which both have a return count; tickers sharing fewer than
    ``min_days`` such days are left out.  Beta is cov(r, r_b) / var(r_b),
    NULL when either series is constant.  The benchmark series has one row
    per trading day; it is written to ``staging_path`` first, so the size
    check before broadcasting it sees its real size rather than an estimate
    inherited from the whole price table, and the ticker rows are never
    shuffled for the join.
    """
    returns = silver.where(F.col("daily_return").isNotNull())
    bench = write_checkpointed(
        returns.where(F.col("ticker") == benchmark).select("date", F.col("daily_return").alias("_rb")), staging_path
    )
    rows = returns.where(F.col("ticker") != benchmark).select("ticker", "date", F.col("daily_return").alias("_r"))
    joined = rows.join(sized_broadcast(bench), "date", "inner")
    stats = joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("_r", "_rb").alias("_cov"),
        F.var_samp("_r").alias("_vr"),
        F.var_samp("_rb").alias("_vb"),
    )
    ok = (F.col("_vr") > 0) & (F.col("_vb") > 0)
    return stats.where(F.col("n_days") >= min_days).select(
        "ticker",
        F.lit(benchmark).alias("benchmark"),
        "n_days",
        F.when(ok, F.col("_cov") / F.col("_vb")).alias("beta"),
        F.when(ok, F.col("_cov") / F.sqrt(F.col("_vr") * F.col("_vb"))).alias("correlation"),
    )


def volume_spikes(silver: DataFrame, window: int = 20, factor: float = 3.0) -> DataFrame:
    """Days whose volume is at least ``factor`` times the mean volume of the previous ``window`` rows.

    The baseline excludes the day itself and is defined only when all
    ``window`` earlier rows have a volume and their mean is positive.  Each
    spike keeps the day's return, to tell news-driven moves from quiet
    volume.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    before = w.rowsBetween(-window, -1)
    full = F.count("volume").over(before) == window
    out = silver.select("ticker", "date", "volume", "daily_return").withColumn(
        "avg_prior_volume", F.when(full, F.avg("volume").over(before))
    )
    ratio = F.when(F.col("avg_prior_volume") > 0, F.col("volume") / F.col("avg_prior_volume"))
    out = out.withColumn("volume_ratio", ratio)
    return out.where(F.col("volume_ratio") >= factor).select(
        "ticker", "date", "volume", "avg_prior_volume", "volume_ratio", "daily_return"
    )


def risk_adjusted_returns(silver: DataFrame, periods: int = 252) -> DataFrame:
    """Per ticker and year: annualised mean return, annualised volatility and their ratio (Sharpe, no risk-free rate).

    Years with fewer than two returns are left out; the ratio is NULL when
    the returns are constant.
    """
    stats = silver.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count("daily_return").alias("n_returns"),
        F.avg("daily_return").alias("_mean"),
        F.stddev_samp("daily_return").alias("_sd"),
    )
    return stats.where(F.col("n_returns") >= 2).select(
        "ticker",
        "year",
        "n_returns",
        (F.col("_mean") * periods).alias("annual_return"),
        (F.col("_sd") * math.sqrt(periods)).alias("annual_volatility"),
        F.when(F.col("_sd") > 0, F.col("_mean") / F.col("_sd") * math.sqrt(periods)).alias("sharpe_ratio"),
    )
