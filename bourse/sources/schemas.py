"""Declared schemas of the landed tables and of each stored layer.

Every table is read with one of these instead of an inferred schema, so a
landed file with an unexpected column type fails at read time rather than
changing the types of the layers downstream.
"""

from pyspark.sql import types as T

# Landed inputs ------------------------------------------------------------

PRICE_BARS = T.StructType(
    [
        T.StructField("bar_date", T.TimestampNTZType()),
        T.StructField("bar_open", T.DoubleType()),
        T.StructField("bar_high", T.DoubleType()),
        T.StructField("bar_low", T.DoubleType()),
        T.StructField("bar_close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("bar_volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
)

COMPANY_PROFILES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

STATEMENT_LINES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("period_type", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

INDICATOR_PAGES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

ECONOMIES = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_group", T.StringType()),
    ]
)

SERIES_CODES = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

LANDED = {
    "price_bars": PRICE_BARS,
    "company_profiles": COMPANY_PROFILES,
    "statement_lines": STATEMENT_LINES,
    "watchlist": WATCHLIST,
    "indicator_pages": INDICATOR_PAGES,
    "economies": ECONOMIES,
    "series_codes": SERIES_CODES,
}

# One record of the record array (element 1) of an indicator page body.
INDICATOR_RECORD = T.StructType(
    [
        T.StructField(
            "indicator",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]),
        ),
        T.StructField(
            "country",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]),
        ),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.LongType()),
    ]
)

# Stored layers ------------------------------------------------------------

FUNDAMENTALS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("enterprise_value", T.LongType()),
        T.StructField("pe_ratio", T.DoubleType()),
        T.StructField("forward_pe", T.DoubleType()),
        T.StructField("dividend_yield", T.DoubleType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("revenue_growth", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
)

INDICATORS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
)

SILVER_PRICES = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
        T.StructField("daily_return", T.DoubleType()),
    ]
)

PRICE_COLUMNS = [f.name for f in PRICE_BARS.fields]
SILVER_COLUMNS = [f.name for f in SILVER_PRICES.fields]
FUNDAMENTAL_COLUMNS = [f.name for f in FUNDAMENTALS.fields]
INDICATOR_COLUMNS = [f.name for f in INDICATORS.fields]
