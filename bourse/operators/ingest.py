"""Landed payloads to bronze rows.

Loaders take DataFrames of landed rows (already read with declared schemas)
and return the bronze rows; writing is left to the jobs in ``bourse.plans``.
"""

from __future__ import annotations

import ast
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import payloads
from bourse.functions.columns import valid_number
from bourse.plans.joins import sized_broadcast
from bourse.sources import schemas

# Bronze fundamentals column <- profile JSON key, and the kind of JSON value taken.
FUNDAMENTAL_FIELDS = [
    ("company_name", "longName", "text"),
    ("sector", "sector", "text"),
    ("industry", "industry", "text"),
    ("market_cap", "marketCap", "integer"),
    ("enterprise_value", "enterpriseValue", "integer"),
    ("pe_ratio", "trailingPE", "number"),
    ("forward_pe", "forwardPE", "number"),
    ("dividend_yield", "dividendYield", "number"),
    ("profit_margin", "profitMargins", "number"),
    ("revenue_growth", "revenueGrowth", "number"),
    ("country", "country", "text"),
    ("currency", "currency", "text"),
]

# The economy and series loaded into the UK indicator table.
UK_COUNTRY_CODE = "GBR"
UK_COUNTRY_NAME = "United Kingdom"
UK_SERIES = ["GDP_GROWTH", "INFLATION", "UNEMPLOYMENT"]


#: The fields of a price download and the bronze columns that they fill.
DOWNLOAD_FIELDS = {
    "Open": "bar_open",
    "High": "bar_high",
    "Low": "bar_low",
    "Close": "bar_close",
    "Adj Close": "adj_close",
    "Volume": "bar_volume",
}
DOWNLOAD_DATE = "Date"

# Prices ---------------------------------------------------------------------


def bronze_prices(landed: DataFrame) -> DataFrame:
    """Landed bars in bronze column order and types, unchanged otherwise."""
    return landed.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PRICE_BARS.fields])


def read_heading(heading: str) -> tuple[str, str]:
    """The field and ticker that a column heading such as ``('Close', 'ABCDE')`` names; a plain one has no ticker."""
    try:
        parts = ast.literal_eval(heading)
    except (SyntaxError, ValueError):
        return heading, ""
    return (parts[0], parts[1]) if isinstance(parts, tuple) and len(parts) == 2 else (heading, "")


class Downloads(NamedTuple):
    """Any number of downloads, each with columns of its own, as two tables.

    ``headings`` has each ``download`` with the array of its column headings,
    ``rows`` each row of a ``download`` with the array of its ``cells`` as text.
    """

    headings: DataFrame
    rows: DataFrame


_LAYOUT = f"date int, tickers array<struct<label: string, {', '.join(f'{c}: int' for c in DOWNLOAD_FIELDS.values())}>>"


def read_layout(headings):
    """Where a download has its dates, and where each of its tickers has which field."""
    date, tickers = None, {}
    for place, (field, ticker) in enumerate(map(read_heading, headings)):
        if field == DOWNLOAD_DATE:
            date = place
        elif field in DOWNLOAD_FIELDS:
            tickers.setdefault(ticker, {})[field] = place
    if date is None:
        raise ValueError(f"a download needs a column {DOWNLOAD_DATE!r}; it has {list(headings[:5])}")
    return date, [(ticker, *map(found.get, DOWNLOAD_FIELDS)) for ticker, found in tickers.items()]


def stack_downloads(downloads: list[DataFrame]) -> Downloads:
    """Downloads that are tables of their own, stacked."""

    def rows(number: int, download: DataFrame) -> DataFrame:
        read_layout(download.columns)
        # Columns are taken by position: tickers may differ only in case, which Spark's names don't tell apart.
        names = [f"_{i}" for i in range(len(download.columns))]
        cells = [F.col(n).cast("double") if isinstance(f.dataType, T.FloatType) else F.col(n) for n, f in zip(names, download.schema)]
        return download.toDF(*names).select(F.lit(number).alias("download"), F.array(*(c.cast("string") for c in cells)).alias("cells"))

    headings = [(number, download.columns) for number, download in enumerate(downloads)]
    return Downloads(
        downloads[0].sparkSession.createDataFrame(headings, "download int, headings array<string>"),
        reduce(DataFrame.unionByName, [rows(*numbered) for numbered in enumerate(downloads)]),
    )


def flatten_downloads(downloads: Downloads) -> DataFrame:
    """One row per ticker and day of downloads that have a column for each field and ticker.

    Headings are the pairs that pandas writes for columns with two levels,
    beside one column of dates.  The result has the price columns and
    ``label``, the ticker exactly as in its headings.  Days on which a ticker
    has no value in any field give no row; a field without a column is NULL.
    Headings are read once per download, and all rows in one pass, however
    many downloads there are.
    """
    types = {f.name: f.dataType for f in schemas.PRICE_BARS.fields}

    def value(ticker: Column, column: str) -> Column:
        text = F.get("cells", ticker[column])
        # Whole numbers are not read as floating point, which would round large ones.
        exact = text.cast("decimal(38,6)") if isinstance(types[column], T.LongType) else text
        return F.when(valid_number(text.cast("double")), exact).cast(types[column]).alias(column)

    columns = list(DOWNLOAD_FIELDS.values())
    layouts = downloads.headings.select("download", F.udf(read_layout, _LAYOUT)("headings").alias("layout"))
    bars = F.transform("layout.tickers", lambda t: F.struct(t["label"].alias("label"), *(value(t, c) for c in columns)))
    return (
        downloads.rows.join(sized_broadcast(layouts), "download")
        .select(F.to_date(F.get("cells", F.col("layout.date"))).cast("timestamp_ntz").alias("bar_date"), F.explode(bars).alias("bar"))
        .select("bar_date", "bar.*")
        .where(F.coalesce(*(F.col(c).cast("double") for c in columns)).isNotNull())
    )


def flatten_download(download: DataFrame) -> DataFrame:
    """One row per ticker and day of a single download (see ``flatten_downloads``)."""
    return flatten_downloads(stack_downloads([download]))


def of_tickers(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars of the tickers in a table, chosen while the prices are scanned if the table is small."""
    return prices.join(sized_broadcast(tickers.select("ticker").distinct()), "ticker", "left_semi")


def select_universe(prices: DataFrame, watchlist: DataFrame, list_name: str) -> DataFrame:
    """Bars of the tickers on one watchlist, each from its entry's start date.

    A ticker listed several times is admitted from its earliest start date, or
    without bound when any entry has none.  The watchlist is first reduced to
    one bound per ticker, so the join keeps each bar once per landed copy.
    """
    bounds = (
        watchlist.where(F.col("list_name") == list_name)
        .groupBy("ticker")
        .agg(
            F.max(F.col("start_date").isNull().cast("int")).alias("open_start"),
            F.min("start_date").alias("first_start"),
        )
        .select(
            "ticker",
            F.when(F.col("open_start") == 0, F.col("first_start").cast("timestamp_ntz")).alias("_from"),
        )
    )
    joined = prices.join(sized_broadcast(bounds), "ticker", "inner")
    return joined.where(F.col("_from").isNull() | (F.col("bar_date") >= F.col("_from"))).select(*schemas.PRICE_COLUMNS)


def bar_rules() -> list[tuple[str, Column]]:
    """Validation rules of a landed bar: (name, condition that is true when the bar fails)."""
    t = F.col("ticker")
    trimmed = F.trim(t)
    price_cols = ["bar_open", "bar_high", "bar_low", "bar_close"]
    nonpositive = None
    for c in price_cols:
        cond = valid_number(c) & (F.col(c) <= 0)
        nonpositive = cond if nonpositive is None else (nonpositive | cond)
    rules = [
        ("missing_ticker", t.isNull() | (trimmed == "")),
        ("untidy_ticker", t.isNotNull() & (trimmed != "") & (t != F.upper(trimmed))),
        ("missing_close", ~valid_number("bar_close")),
        ("nonpositive_price", nonpositive),
        ("high_below_low", F.col("bar_high") < F.col("bar_low")),
        ("date_not_midnight", F.col("bar_date") != F.to_date("bar_date").cast("timestamp_ntz")),
        ("missing_volume", F.col("bar_volume").isNull()),
    ]
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


def bar_failures(prices: DataFrame) -> Column:
    """Sorted names of the validation rules a landed bar fails (empty if none)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in bar_rules()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def validate_bars(prices: DataFrame) -> DataFrame:
    """Every landed bar with ``reasons``: the rules it fails, sorted."""
    return prices.withColumn("reasons", bar_failures(prices))


# Company profiles -------------------------------------------------------------


def load_fundamentals(profiles: DataFrame) -> DataFrame:
    """One 14-column fundamentals row per landed profile, repeats included.

    Fields whose JSON type does not match the column give NULL; a body that is
    not a valid JSON object gives NULL in all twelve fields.
    """
    v = payloads.parse("body")
    parsed = profiles.select("ticker", "fetched_at", F.when(payloads.is_object(v), v).alias("_v"))
    getters = {"text": payloads.text_field, "integer": payloads.integer_field, "number": payloads.number_field}
    fields = [getters[kind]("_v", key).alias(name) for name, key, kind in FUNDAMENTAL_FIELDS]
    return parsed.select("ticker", *fields, F.col("fetched_at").alias("ingestion_time"))


def profile_rules() -> list[tuple[str, Column]]:
    """Reasons a landed profile cannot give a usable row: (name, condition)."""
    v = payloads.parse("body")
    t = F.col("ticker")
    any_value = None
    for _, key, _ in FUNDAMENTAL_FIELDS:
        has = payloads.has_value(v, key)
        any_value = has if any_value is None else (any_value | has)
    valid = payloads.is_object(v)
    return [
        ("missing_ticker", t.isNull() | (F.trim(t) == "")),
        ("invalid_body", ~valid),
        ("empty_body", valid & ~F.coalesce(any_value, F.lit(False))),
    ]


def profile_audit(profiles: DataFrame) -> DataFrame:
    """One row per landed profile and reason it cannot give a usable row."""
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in profile_rules()])
    return profiles.select(
        "ticker", "fetched_at", F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason")
    )


# Indicator pages ----------------------------------------------------------------

def page_records(pages: DataFrame) -> DataFrame:
    """Pages with ``records``: the parsed record array (element 1), NULL when missing or not an array.

    ``get_json_object`` extracts element 1 as JSON text without building the
    whole document; ``from_json`` would wrap a lone object into a one-record
    array, so the text must start as an array.
    """
    element = F.get_json_object("body", "$[1]")
    is_array = F.coalesce(F.ltrim(element).startswith("["), F.lit(False))
    records = F.from_json(element, T.ArrayType(schemas.INDICATOR_RECORD))
    return pages.withColumn("records", F.when(is_array, records))


def indicator_records(pages: DataFrame) -> DataFrame:
    """Every record of every page, null values included; pages without a record array give none."""
    return page_records(pages).select(
        "country_code",
        "indicator_code",
        "page",
        F.explode("records").alias("r"),
        "fetched_at",
    ).select(
        "country_code",
        "indicator_code",
        "page",
        F.col("r.countryiso3code").alias("iso3"),
        F.col("r.date").cast("bigint").alias("year"),
        F.col("r.value").alias("value"),
        "fetched_at",
    )


def _observations(labelled_pages: DataFrame) -> DataFrame:
    """Observations of labelled pages; a page without a record array fails the load."""
    with_records = page_records(labelled_pages)
    checked = F.when(
        F.col("records").isNull(),
        F.raise_error(
            F.concat(
                F.lit("indicator page has no record array: "),
                F.col("country_code"),
                F.lit(" "),
                F.col("indicator_code"),
                F.lit(" page "),
                F.col("page").cast("string"),
            )
        ),
    ).otherwise(F.col("records"))
    return (
        with_records.select("country", "country_code", "indicator", "fetched_at", F.explode(checked).alias("r"))
        .where(F.col("r.value").isNotNull())
        .select(
            "country",
            "country_code",
            "indicator",
            F.col("r.date").cast("bigint").alias("year"),
            F.col("r.value").alias("value"),
            F.col("fetched_at").alias("ingestion_time"),
        )
    )


def load_indicators(
    pages: DataFrame,
    series: DataFrame,
    country_code: str = UK_COUNTRY_CODE,
    country_name: str = UK_COUNTRY_NAME,
    indicators: list[str] | None = None,
) -> DataFrame:
    """Yearly non-null observations of one configured economy and series list."""
    indicators = indicators or UK_SERIES
    wanted = series.where(F.col("indicator").isin(indicators)).select("indicator", "indicator_code")
    labelled = (
        pages.where(F.col("country_code") == country_code)
        .join(sized_broadcast(wanted), "indicator_code", "inner")
        .withColumn("country", F.lit(country_name))
    )
    return _observations(labelled)


def series_grid(economies: DataFrame, series: DataFrame) -> DataFrame:
    """Every economy with every series: the product of two fixed-size lookup tables."""
    return economies.select("country_code", "country_name").join(
        sized_broadcast(series.select("indicator", "indicator_code")), how="cross"
    )


def load_indicator_grid(pages: DataFrame, economies: DataFrame, series: DataFrame) -> DataFrame:
    """Yearly non-null observations of every economy and every series.

    A page belongs to the grid when its economy and its series are both known,
    so two equi-joins against the lookups select and label it.
    """
    labelled = pages.join(
        sized_broadcast(economies.select("country_code", F.col("country_name").alias("country"))),
        "country_code",
        "inner",
    ).join(sized_broadcast(series.select("indicator", "indicator_code")), "indicator_code", "inner")
    return _observations(labelled)
