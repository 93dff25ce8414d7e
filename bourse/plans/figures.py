"""Dashboard figures that each load brings up to date, without building gold anew.

The figures of a slice are sums over its tickers.  A load therefore replaces
only the sums of the tickers that it brings bars for, or whose companies changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.operators import dashboard, ingest, star
from bourse.plans import incremental, pipeline
from bourse.sources import schemas
from bourse.sources.landed import landed_path
from bourse.sources.storage import BucketedTable, Lake, LoadLog, data_files, identity_of, remove_own, write_checkpointed

_TEXT, _COUNT, _NUMBER = T.StringType(), T.LongType(), T.DoubleType()
SUMS = T.StructType(
    [
        T.StructField("sector", _TEXT),
        T.StructField("ticker", _TEXT),
        T.StructField("n_rows", _COUNT),
        T.StructField("closes", _COUNT),
        T.StructField("close_sum", _NUMBER),
        T.StructField("volume", T.DecimalType(30, 0)),
        T.StructField("volatilities", _COUNT),
        T.StructField("volatility_sum", _NUMBER),
        T.StructField("best", _NUMBER),
        T.StructField("worst", _NUMBER),
        T.StructField("dollar_volume", _NUMBER),
        # A checksum of the ticker's company rows; NULL without any.
        T.StructField("companies", T.DecimalType(38, 0)),
    ]
)


def _company_marks(companies: DataFrame) -> DataFrame:
    """Per ticker a checksum of its company rows, which changes with their number and sectors."""
    return companies.groupBy("ticker").agg(F.sum(F.xxhash64("ticker", "sector").cast("decimal(38,0)")).alias("companies"))


def refresh_figures(spark: SparkSession, landing: str, companies: DataFrame, lake: Lake) -> DataFrame:
    """Take the price files that landed since the last call into the stored sums; returns the figures of every slice.

    ``companies`` is the company dimension as it is now.  A ticker without a
    company keeps a row without sums, so that it is noticed once it has one.
    The files count as taken when their sums are stored: after a stop, the next
    call takes them again, which changes nothing twice.
    """
    prices = incremental.silver_store(spark, lake.path(pipeline.SILVER, "silver_prices_by_ticker"))
    sums = BucketedTable(spark, lake.path(pipeline.GOLD, "dashboard_sums"), ["ticker"], SUMS)
    taken = LoadLog(spark, lake.path(pipeline.GOLD, "dashboard_files"), schemas.PRICE_BARS)
    files = taken.new_files(data_files(spark, landed_path(landing, "price_bars")))

    marks = _company_marks(companies)
    known = sums.read().select("ticker", F.col("companies").alias("_companies")).distinct()
    changed = known.join(marks, "ticker", "left").where(~F.col("companies").eqNullSafe(F.col("_companies"))).select("ticker")
    if files:
        bars = ingest.bronze_prices(spark.read.schema(schemas.PRICE_BARS).parquet(*files.values()))
        incremental.upsert_silver(prices, bars)
        changed = changed.unionByName(bars.where(F.col("ticker").isNotNull()).select("ticker"))
    staging = lake.staging("figures")
    changed = write_checkpointed(changed.distinct(), f"{staging}/tickers")
    ids = sums.bucket_ids(changed)
    if ids:
        silver = ingest.of_tickers(prices.read_buckets(prices.bucket_ids(changed)), changed)
        view = dashboard.analysis_view(star.fact_performance(silver, companies), companies)
        renewed = changed.join(dashboard.partial_sums(view), "ticker", "left").join(marks, "ticker", "left")
        renewed = write_checkpointed(renewed.select(*(F.col(f.name).cast(f.dataType) for f in SUMS)), f"{staging}/sums")
        sums.replace_buckets(ids, sums.read_buckets(ids).join(changed, "ticker", "left_anti").unionByName(renewed))
    if files:
        taken.publish(identity_of(files), files)
    remove_own(spark, staging)
    return dashboard.slices_of_sums(sums.read().where("n_rows > 0"))
