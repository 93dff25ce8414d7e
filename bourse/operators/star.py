"""Silver to the gold star schema: three dimensions and the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import date_key, day_name, month_name
from bourse.operators.keys import dense_key
from bourse.plans.joins import sized_broadcast

DIM_COMPANY_COLUMNS = [
    "company_key",
    "ticker",
    "company_name",
    "sector",
    "industry",
    "market_cap",
    "pe_ratio",
    "dividend_yield",
    "country",
    "currency",
]

# Company rows are numbered in this order, every column ascending, NULL last.
COMPANY_KEY_ORDER = [
    "ticker",
    "company_name",
    "sector",
    "industry",
    "market_cap",
    "pe_ratio",
    "dividend_yield",
    "country",
    "currency",
    "enterprise_value",
    "forward_pe",
    "profit_margin",
    "revenue_growth",
    "ingestion_time",
]

ECONOMY_KEY_ORDER = ["year", "indicator", "country_code", "value", "ingestion_time"]

FACT_COLUMNS = [
    "date_key",
    "company_key",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "daily_return",
]


def dim_company(companies: DataFrame, staging_path: str) -> DataFrame:
    """Company dimension: one row per cleaned company row, keyed 1..n in ticker order."""
    keyed = dense_key(companies, [F.asc_nulls_last(c) for c in COMPANY_KEY_ORDER], "company_key", staging_path)
    return keyed.select(*DIM_COMPANY_COLUMNS)


def dim_date(silver: DataFrame) -> DataFrame:
    """Date dimension: the distinct calendar days present in silver prices."""
    days = silver.select(F.to_date("date").alias("full_date")).distinct()
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("long").alias("year"),
        F.month("full_date").cast("long").alias("month"),
        month_name("full_date").alias("month_name"),
        F.quarter("full_date").cast("long").alias("quarter"),
        day_name("full_date").alias("day_name"),
    )


def dim_economy(economy: DataFrame, staging_path: str) -> DataFrame:
    """Economy dimension: cleaned indicator rows keyed 1..n by year, indicator, economy and value."""
    keyed = dense_key(economy, [F.asc_nulls_last(c) for c in ECONOMY_KEY_ORDER], "economy_key", staging_path)
    return keyed.select("economy_key", "country", "country_code", "indicator", "year", "value")


def fact_performance(silver: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily fact: silver rows joined to company rows of the same ticker (inner).

    The company side is a dimension; it is broadcast only when its size check
    passes, so the price side is never shuffled for the join in that case.
    """
    dim = sized_broadcast(companies.select("ticker", "company_key"))
    return silver.join(dim, "ticker", "inner").select(
        date_key("date").alias("date_key"),
        "company_key",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "daily_return",
    )


def star_join(fact: DataFrame, companies: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with their company and calendar day (inner joins on both keys)."""
    return (
        fact.join(sized_broadcast(companies.select("company_key", "ticker", "company_name")), "company_key", "inner")
        .join(sized_broadcast(dates.select("date_key", "full_date")), "date_key", "inner")
        .select("date_key", "full_date", "ticker", "company_name", "close_price", "daily_return")
    )
