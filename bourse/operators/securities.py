"""One master record per security, whatever the spelling of its ticker, with an id that lasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.operators.keys import dense_key


def master_form(ticker: str = "ticker") -> Column:
    """The ticker without spaces around it, in upper case."""
    return F.upper(F.trim(ticker))


def _latest(column: str) -> Column:
    """The newest value that is not NULL; of several, the first in code point order."""
    age = -F.unix_micros(F.col("ingestion_time").cast("timestamp"))
    return F.min(F.when(F.col(column).isNotNull(), F.struct(age.alias("age"), F.col(column).alias("value"))))["value"].alias(column)


def master_records(prices: DataFrame, companies: DataFrame, statements: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per master form of a ticker found in any of the tables.

    Each table is reduced to its spellings first, so a ticker that is landed
    again and again costs one row per task.
    """
    day = F.to_date("bar_date")
    parts = [
        prices.groupBy("ticker").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day")),
        companies.select("ticker").distinct(),
        statements.select("ticker").distinct().withColumn("has_statements", F.lit(True)),
        watchlist.select("ticker").distinct().withColumn("on_watchlist", F.lit(True)),
    ]
    spellings = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    described = companies.withColumn("master", master_form()).groupBy("master").agg(*map(_latest, ("company_name", "sector", "currency")))
    named = spellings.withColumn("master", master_form()).where(F.col("master") != "")
    return (
        named.groupBy("master")
        .agg(
            F.sort_array(F.collect_set("ticker")).alias("spellings"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.coalesce(F.max("has_statements"), F.lit(False)).alias("has_statements"),
            F.coalesce(F.max("on_watchlist"), F.lit(False)).alias("on_watchlist"),
        )
        .join(described, "master", "left")
        .withColumnRenamed("master", "ticker")
    )


def with_lasting_ids(records: DataFrame, known: DataFrame, staging_path: str) -> DataFrame:
    """The records with ``security_id``: the one in ``known (ticker, security_id)``, or the next free number."""
    last = known.agg(F.max("security_id")).first()[0] or 0
    new = records.select("ticker").join(known, "ticker", "left_anti")
    numbered = dense_key(new, [F.col("ticker")], "place", staging_path).select("ticker", (F.col("place") + last).alias("security_id"))
    columns = ["ticker", "spellings", "company_name", "sector", "currency", "first_day", "last_day", "has_statements", "on_watchlist"]
    return records.join(known.select("ticker", "security_id").unionByName(numbered), "ticker").select("security_id", *columns)
