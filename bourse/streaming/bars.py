"""Structured Streaming loads of landed price files.

Every query keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with an idempotent step, so a micro-batch replayed after a
failure or restart changes nothing and no landed row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions.columns import day_start
from bourse.operators import cleaning, ingest
from bourse.plans import incremental
from bourse.sources.storage import BucketedTable, LoadLog, file_identity, identity_of, remove_own

LATEST_BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ingestion_time", T.TimestampNTZType()),
    ]
)

DAILY_DOLLAR_VOLUME = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("dollar_volume", T.DoubleType()),
        T.StructField("tickers", T.LongType()),
    ]
)

WINNERS = T.StructType([f for f in incremental.schemas.SILVER_PRICES.fields if f.name != "daily_return"])


def _run(stream: DataFrame, checkpoint: str, handler, available_now: bool = True, name: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_to_bronze(stream: DataFrame, log: LoadLog, checkpoint: str, available_now: bool = True):
    """Append each micro-batch of landed bars to the load-partitioned bronze log.

    A load is named after its files and leaves out those that any load has
    taken before, be it a replay of this batch or a load outside the stream.
    """
    rows = stream.select("*", F.col("_metadata").alias("_file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        source = ("_file.file_path", "_file.file_size", F.unix_millis("_file.file_modification_time"))
        paths = {file_identity(*file): file[0] for file in batch.select(*source).distinct().collect()}
        files = log.new_files(paths)
        if files:
            new = batch.where(F.col("_file.file_path").isin(list(files.values())))
            log.append(ingest.bronze_prices(new), identity_of(files), files)

    return _run(rows, checkpoint, handle, available_now)


def stream_silver(stream: DataFrame, store: BucketedTable, checkpoint: str, available_now: bool = True):
    """Merge each micro-batch into the silver price store; returns of touched tickers are refreshed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_silver(store, batch)

    return _run(stream, checkpoint, handle, available_now)


def stream_latest_bar(stream: DataFrame, store: BucketedTable, checkpoint: str, available_now: bool = True):
    """Keep the latest bar per ticker: a streaming max per ticker, upserted by ticker.

    The aggregation state holds one row per ticker; each micro-batch emits
    the tickers whose latest bar changed (update mode), and the store replaces
    their rows.  The latest bar is the newest day, and within it the winning
    copy (the same rule as the silver cleaning).
    """
    rows = stream.where(F.col("ticker").isNotNull()).withColumn("date", day_start("bar_date"))
    newest = F.max(F.struct(F.col("date").alias("d"), cleaning.copy_key().alias("c"))).alias("w")
    latest = rows.groupBy("ticker").agg(newest).select(
        "ticker",
        F.col("w.d").alias("date"),
        F.col("w.c.bar_close").alias("close_price"),
        F.col("w.c.bar_volume").alias("volume"),
        F.col("w.c.ingestion_time").alias("ingestion_time"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The emitted rows are few (one per changed ticker); stage them so the
        # store update reads files rather than re-running the stateful plan.
        staged = f"{store.path}_updates/{batch_id:012d}"
        batch.write.mode("overwrite").parquet(staged)
        updates = batch.sparkSession.read.parquet(staged)
        store.replace_buckets(store.bucket_ids(updates), _merge_latest(store, updates))
        remove_own(batch.sparkSession, staged)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _merge_latest(store: BucketedTable, updates: DataFrame) -> DataFrame:
    """Stored rows of the touched buckets with the updated tickers replaced."""
    ids = store.bucket_ids(updates)
    kept = store.read_buckets(ids).join(updates.select("ticker"), "ticker", "left_anti")
    return kept.unionByName(updates.select(*LATEST_BAR.fieldNames()))


def by_month(date: str = "date") -> Column:
    """A bucket for each calendar month, counted through the years."""
    return F.coalesce(F.year(date) * 12 + F.month(date), F.lit(0))


def stream_daily_dollar_volume(
    stream: DataFrame, winners: BucketedTable, daily: BucketedTable, checkpoint: str, available_now: bool = True
):
    """Maintain dollar volume per trading day from the winning copy of each bar.

    Both stores are bucketed by date, best with ``by_month``, as new bars are
    mostly of the last days.  A micro-batch merges its copies into the winners of
    the touched buckets, then recomputes the daily totals of exactly those, so
    superseded copies drop out of the totals.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        copies = cleaning.latest_copies(batch).persist()
        ids = winners.upsert(copies, cleaning.merge_silver_copies)
        daily.replace_buckets(ids, daily_totals(winners.read_buckets(ids)))
        copies.unpersist()

    return _run(stream, checkpoint, handle, available_now)


def daily_totals(winners: DataFrame) -> DataFrame:
    both = F.col("close_price").isNotNull() & F.col("volume").isNotNull()
    return winners.groupBy("date").agg(
        F.coalesce(F.sum(F.when(both, F.col("close_price") * F.col("volume"))), F.lit(0.0)).alias("dollar_volume"),
        F.count("close_price").alias("tickers"),
    )
