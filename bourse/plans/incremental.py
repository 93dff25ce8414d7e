"""Batch-wise maintenance of silver prices, volatility and company snapshots.

Each store is a ``BucketedTable`` bucketed by ticker, so a batch rewrites only
the buckets of the tickers it touches.  Merges reduce stored rows and new
copies with the same latest-copy rule as the full rebuild, which makes the
result independent of how the input was split into batches, of their order,
and of repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.operators import cleaning, dashboard
from bourse.sources import schemas
from bourse.sources.storage import BUCKET, BucketedTable

VOLATILITY_STORE = T.StructType(
    list(schemas.SILVER_PRICES.fields) + [T.StructField("rolling_volatility", T.DoubleType())]
)


def silver_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    return BucketedTable(spark, path, ["ticker"], schemas.SILVER_PRICES, buckets)


def volatility_store(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    return BucketedTable(spark, path, ["ticker"], VOLATILITY_STORE, buckets)


def profile_store(spark: SparkSession, path: str, buckets: int = 16) -> BucketedTable:
    return BucketedTable(spark, path, ["ticker"], schemas.FUNDAMENTALS, buckets)


def _touched(store: BucketedTable, bronze_batch: DataFrame) -> list[int]:
    """Buckets of the batch's tickers, from the tickers alone."""
    return store.bucket_ids(bronze_batch.where(F.col("ticker").isNotNull()).select("ticker"))


def upsert_silver(store: BucketedTable, bronze_batch: DataFrame) -> list[int]:
    """Merge a batch of bronze bars into silver by (ticker, day); returns are refreshed.

    Stored rows are shuffled once: the merge, the returns and the write all
    work on whole buckets.
    """
    ids = _touched(store, bronze_batch)
    if ids:
        rows = store.read_buckets(ids).drop("daily_return").unionByName(cleaning.latest_copies(bronze_batch))
        merged = cleaning.merge_silver_copies(store.by_bucket(rows), within=(BUCKET,))
        store.replace_buckets(ids, cleaning.with_daily_return(merged, within=(BUCKET,)))
    return ids


def refresh_volatility(store: BucketedTable, bronze_batch: DataFrame) -> list[int]:
    """Merge a batch; returns and volatility change only where a close did, and on the later days of that ticker.

    Most of a batch repeats bars that are stored already.  Tickers without a
    new or restated close keep their stored figures, and so do the days of
    other tickers before their first changed one.  Stored figures travel with
    their rows, which are shuffled once, in whole buckets.
    """
    ids = _touched(store, bronze_batch)
    if not ids:
        return ids
    figures = ["daily_return", "rolling_volatility"]
    stored = store.read_buckets(ids).withColumn("_stored", F.struct("close_price", *figures)).drop(*figures)
    rows = stored.unionByName(cleaning.latest_copies(bronze_batch), allowMissingColumns=True)
    merged = cleaning.merge_silver_copies(store.by_bucket(rows), "_stored", within=(BUCKET,))
    changed = F.col("_stored").isNull() | ~F.col("close_price").eqNullSafe(F.col("_stored.close_price"))
    by_day = Window.partitionBy(BUCKET, "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    renewed = cleaning.with_daily_return(merged.withColumn("_renew", F.max(changed).over(by_day)), within=(BUCKET,))
    renewed = renewed.withColumn("rolling_volatility", dashboard.rolling_volatility(renewed, [BUCKET, "ticker"], ["date"]))
    kept = (F.when(F.col("_renew"), F.col(c)).otherwise(F.col(f"_stored.{c}")).alias(c) for c in figures)
    store.replace_buckets(ids, renewed.select(BUCKET, *cleaning.SILVER_FIELDS, *kept))
    return ids


def upsert_profiles(store: BucketedTable, fundamentals_batch: DataFrame) -> list[int]:
    """Keep the newest fundamentals row per ticker."""
    return store.upsert(fundamentals_batch.where(F.col("ticker").isNotNull()), cleaning.latest_profiles)


def time_batches(df: DataFrame, column: str, batches: int) -> list[DataFrame]:
    """Split rows into ``batches`` consecutive ranges of a timestamp column.

    Only the minimum and maximum are fetched; each batch is a filter on the
    column, so every batch scan can skip files and row groups outside its range.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    bounds = [lo + step * i for i in range(1, batches)]
    def lit(value):
        return F.lit(value.isoformat(sep=" ")).cast(df.schema[column].dataType)

    out = []
    prev = None
    for b in bounds + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col(column) > lit(prev))
        if b is not None:
            cond = cond & (F.col(column) <= lit(b))
        out.append(df.where(cond))
        prev = b
    return out
