"""The analysis view behind the dashboard, and each of its panels.

Every panel is a function of the analysis view, so a caller that shows
several panels can persist the view once and share it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions import labels
from bourse.functions.columns import key_to_date, ratio
from bourse.operators import ingest
from bourse.plans.joins import sized_broadcast

VOLATILITY_WINDOW = 30
PERIODS_PER_YEAR = 252

# Display defaults for facts whose company is unknown.
DEFAULT_TICKER = "TICKER"
DEFAULT_COMPANY = "Unknown Asset"
DEFAULT_SECTOR = "Technology"
ALL = "All"

KPI_COLUMNS = ["avg_close", "total_volume_m", "avg_volatility_pct", "max_gain_pct", "max_loss_pct"]


def rolling_volatility(df: DataFrame, series: list[str], order: list[str], returns: str = "daily_return",
                       n: int = VOLATILITY_WINDOW, periods: int = PERIODS_PER_YEAR):
    """Annualised rolling volatility in percent over the last ``n`` rows of a series.

    Sample standard deviation of the row's and the ``n - 1`` previous returns,
    times sqrt(periods) times 100, only when all ``n`` returns are non-null.
    """
    w = Window.partitionBy(*series).orderBy(*order).rowsBetween(-(n - 1), 0)
    r = F.col(returns)
    return F.when(F.count(r).over(w) == n, F.stddev_samp(r).over(w) * math.sqrt(periods) * 100)


def price_volatility(silver: DataFrame) -> DataFrame:
    """Silver prices with rolling volatility per ticker in date order."""
    return silver.withColumn("rolling_volatility", rolling_volatility(silver, ["ticker"], ["date"]))


def analysis_view(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Facts with company display fields, parsed date, volatility and dollar volume.

    A left join keeps facts of unknown companies under display defaults.  The
    volatility series is the displayed ticker ordered by date, then company key.
    """
    dim = sized_broadcast(companies.select("company_key", "ticker", "company_name", "sector"))
    view = fact.join(dim, "company_key", "left").select(
        "date_key",
        F.col("date_key").cast("string").alias("date_str"),
        F.coalesce("ticker", F.lit(DEFAULT_TICKER)).alias("ticker"),
        F.coalesce("company_name", F.lit(DEFAULT_COMPANY)).alias("company_name"),
        F.coalesce("sector", F.lit(DEFAULT_SECTOR)).alias("sector"),
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "daily_return",
        key_to_date("date_key").alias("date"),
        "company_key",
    )
    view = view.withColumn("rolling_volatility", rolling_volatility(view, ["ticker"], ["date", "company_key"]))
    return view.withColumn("dollar_volume", F.col("close_price") * F.col("volume")).drop("company_key")


def slice_view(view: DataFrame, sector: str | None = ALL, ticker: str | None = ALL) -> DataFrame:
    """Rows of one sector and one ticker; 'All' (or None) leaves that slicer open."""
    out = view
    if sector not in (None, ALL):
        out = out.where(F.col("sector") == sector)
    if ticker not in (None, ALL):
        out = out.where(F.col("ticker") == ticker)
    return out


def chosen_bars(prices: DataFrame, companies: DataFrame, sector: str | None = ALL, *tickers: str | None) -> DataFrame:
    """All bars that a slice of the analysis view needs: those of every ticker with a company row in it.

    A ticker is displayed as it is priced, so a chosen one is a filter on the
    scan.  A ticker keeps all its bars, so its volatility is that of the whole view.
    """
    for ticker in tickers:
        if ticker not in (None, ALL):
            prices = prices.where(F.col("ticker") == ticker)
    if sector in (None, ALL):
        return prices
    return ingest.of_tickers(prices, companies.where(F.coalesce("sector", F.lit(DEFAULT_SECTOR)) == sector))


def traded_companies(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Displayed sector and ticker of every company row with prices, from the tickers alone."""
    traded = companies.join(prices.select("ticker").distinct(), "ticker", "left_semi")
    return traded.select(F.coalesce("sector", F.lit(DEFAULT_SECTOR)).alias("sector"), "ticker")


def cross_filter(view: DataFrame, clicked: str | None = None) -> DataFrame:
    """Rows of the clicked ticker, or all rows when nothing is clicked."""
    return view if clicked is None else view.where(F.col("ticker") == clicked)


def _kpi_aggregates():
    return [
        F.avg("close_price").alias("avg_close"),
        # Volumes of a large market add up past 64 bits.
        (F.coalesce(F.sum(F.col("volume").cast("decimal(20,0)")), F.lit(0)).cast("double") / 1e6).alias("total_volume_m"),
        F.avg("rolling_volatility").alias("avg_volatility_pct"),
        (F.max("daily_return") * 100).alias("max_gain_pct"),
        (F.min("daily_return") * 100).alias("max_loss_pct"),
    ]


def kpis(view: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean close, total volume in millions, mean volatility, best and worst day in percent."""
    if by:
        return view.groupBy(*by).agg(*_kpi_aggregates())
    return view.agg(*_kpi_aggregates())


def every_choice(rows: DataFrame, aggregates: list[Column]) -> DataFrame:
    """The aggregates for every choice of the sector and ticker slicers, NULL for 'All'.

    One pass over the rows serves all choices.  The row of both slicers at
    'All' is there even when there are no rows.
    """
    cells = rows.cube("sector", "ticker").agg(*aggregates)
    everything = rows.sparkSession.range(1).select(F.lit(None).cast("string").alias("s"), F.lit(None).cast("string").alias("t"))
    same = F.col("sector").eqNullSafe(F.col("s")) & F.col("ticker").eqNullSafe(F.col("t"))
    return cells.join(everything, same, "full").drop("s", "t").na.fill(0.0, ["total_volume_m", "dollar_volume"])


def slices(view: DataFrame) -> DataFrame:
    """KPIs and dollar volume of every choice of the slicers, from the analysis view."""
    return every_choice(view, [*_kpi_aggregates(), F.coalesce(F.sum("dollar_volume"), F.lit(0.0)).alias("dollar_volume")])


def partial_sums(view: DataFrame) -> DataFrame:
    """Per sector and ticker, sums of the analysis view that add up to the KPIs of any slice."""
    return view.groupBy("sector", "ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("close_price").alias("closes"),
        F.sum("close_price").alias("close_sum"),
        F.sum(F.col("volume").cast("decimal(20,0)")).alias("volume"),
        F.count("rolling_volatility").alias("volatilities"),
        F.sum("rolling_volatility").alias("volatility_sum"),
        F.max("daily_return").alias("best"),
        F.min("daily_return").alias("worst"),
        F.sum("dollar_volume").alias("dollar_volume"),
    )


def slices_of_sums(sums: DataFrame) -> DataFrame:
    """What ``slices`` gives, from the partial sums of all sectors and tickers."""
    return every_choice(
        sums,
        [
            ratio(F.sum("close_sum"), F.sum("closes")).alias("avg_close"),
            (F.coalesce(F.sum("volume"), F.lit(0)).cast("double") / 1e6).alias("total_volume_m"),
            ratio(F.sum("volatility_sum"), F.sum("volatilities")).alias("avg_volatility_pct"),
            (F.max("best") * 100).alias("max_gain_pct"),
            (F.min("worst") * 100).alias("max_loss_pct"),
            F.coalesce(F.sum("dollar_volume"), F.lit(0.0)).alias("dollar_volume"),
        ],
    )


def kpi_labels(kpi_row: DataFrame) -> DataFrame:
    """Display text for the KPIs."""
    return kpi_row.select(
        labels.money("avg_close").alias("close_label"),
        labels.millions("total_volume_m").alias("volume_label"),
        labels.percent("avg_volatility_pct").alias("volatility_label"),
        labels.percent("max_gain_pct", signed=True).alias("gain_label"),
        labels.percent("max_loss_pct").alias("loss_label"),
    )


def liquidity_ranking(view: DataFrame) -> DataFrame:
    """Per ticker: total dollar volume and mean daily return, most liquid first."""
    return (
        view.groupBy("ticker")
        .agg(
            F.coalesce(F.sum("dollar_volume"), F.lit(0.0)).alias("dollar_volume"),
            F.avg("daily_return").alias("avg_return"),
        )
        .orderBy(F.desc("dollar_volume"), F.asc("ticker"))
    )


def sector_options(view: DataFrame) -> DataFrame:
    """Distinct non-null sectors, sorted."""
    return view.select("sector").where(F.col("sector").isNotNull()).distinct().orderBy("sector")


def ticker_options(view: DataFrame) -> DataFrame:
    """Distinct (sector, ticker) pairs, both non-null, sorted."""
    return (
        view.select("sector", "ticker")
        .where(F.col("sector").isNotNull() & F.col("ticker").isNotNull())
        .distinct()
        .orderBy("sector", "ticker")
    )


def trend_series(view: DataFrame) -> DataFrame:
    """Date, close and volatility per ticker for the trend chart."""
    return view.select("ticker", "date", "close_price", "rolling_volatility")


def detail_matrix(view: DataFrame) -> DataFrame:
    """The detail table, newest day first."""
    return view.select(
        "date_str", "ticker", "company_name", "close_price", "volume", "daily_return", "rolling_volatility"
    ).orderBy(F.desc("date_str"), F.asc("ticker"))


def formatted_matrix(matrix: DataFrame) -> DataFrame:
    """The detail table with currency, volume and percent text."""
    return matrix.select(
        "date_str",
        "ticker",
        "company_name",
        labels.money("close_price", thousands=True).alias("close_text"),
        labels.count_text("volume").alias("volume_text"),
        labels.percent(F.col("daily_return") * 100).alias("return_text"),
        labels.percent("rolling_volatility").alias("volatility_text"),
    )
