"""Layer writes: idempotent loads, replaced layers, published builds and upserts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bourse.operators import cleaning
from bourse.plans import incremental, pipeline
from bourse.sources import schemas
from bourse.sources.landed import read_landed
from bourse.sources.storage import BuildSet, Lake, exists


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_rerun_of_a_load_adds_nothing(spark, small_landing, scratch):
    lake = Lake(scratch)
    first = pipeline.ingest_price_bars(spark, small_landing, lake).count()
    again = pipeline.ingest_price_bars(spark, small_landing, lake).count()
    landed = read_landed(spark, small_landing, "price_bars").count()
    assert first == again == landed


def test_bronze_keeps_values_types_and_nan(spark, small_landing, scratch):
    out = pipeline.ingest_price_bars(spark, small_landing, Lake(scratch))
    assert out.schema == schemas.PRICE_BARS
    landed = read_landed(spark, small_landing, "price_bars")
    assert rows_of(out) == rows_of(landed)


def test_separate_loads_accumulate(spark, small_landing, scratch):
    log = pipeline.bronze_log(spark, Lake(scratch))
    bars = read_landed(spark, small_landing, "price_bars")
    for load in ["a", "b", "b"]:
        log.append(bars, load)
    assert log.read().count() == 2 * bars.count()


def test_gold_build_is_published_only_when_complete(spark, small_landing, scratch):
    lake = Lake(scratch)
    pipeline.refresh(spark, small_landing, lake)
    builds = BuildSet(spark, lake.path("gold", "star"))
    current = builds.current()
    # A build that stops before its commit marker is never current.
    half = builds.new_build_id()
    spark.range(1).write.parquet(builds.table_path(half, pipeline.GOLD_FACT))
    assert builds.current() == current
    counts = {r.table_name: r.row_count for r in pipeline.gold_row_counts(spark, builds).collect()}
    assert counts[pipeline.GOLD_FACT] > 0
    for t in pipeline.GOLD_TABLES:
        exported = spark.read.parquet(os.path.join(lake.path("gold", "export"), t))
        assert exported.count() == counts[t]


def test_refresh_twice_does_not_duplicate_bronze(spark, small_landing, scratch):
    lake = Lake(scratch)
    pipeline.refresh(spark, small_landing, lake)
    pipeline.refresh(spark, small_landing, lake)
    assert pipeline.read_bronze_prices(spark, lake).count() == read_landed(spark, small_landing, "price_bars").count()


def test_upsert_any_split_any_order_and_repeats(spark, small_landing, scratch):
    bronze = read_landed(spark, small_landing, "price_bars")
    expected = rows_of(cleaning.silver_prices(bronze), schemas.SILVER_COLUMNS)
    batches = incremental.time_batches(bronze, "ingestion_time", 3)
    store = incremental.silver_store(spark, scratch + "/silver", buckets=8)
    for b in [batches[2], batches[0], batches[1], batches[0]]:
        incremental.upsert_silver(store, b)
    assert rows_of(store.read(), schemas.SILVER_COLUMNS) == expected


def test_volatility_refresh_equals_full_rebuild(spark, small_landing, scratch):
    from bourse.operators import dashboard

    bronze = read_landed(spark, small_landing, "price_bars")
    cols = ["ticker", "date", "daily_return", "rolling_volatility"]
    full = dashboard.price_volatility(cleaning.silver_prices(bronze)).select(*cols).collect()
    store = incremental.volatility_store(spark, scratch + "/vol", buckets=8)
    for b in incremental.time_batches(bronze, "ingestion_time", 3):
        incremental.refresh_volatility(store, b)
    got = {(r.ticker, r.date): r for r in store.read().select(*cols).collect()}
    assert len(got) == len(full)
    for r in full:
        g = got[(r.ticker, r.date)]
        for c in ("daily_return", "rolling_volatility"):
            assert (g[c] is None) == (r[c] is None)
            if r[c] is not None:
                assert g[c] == pytest.approx(r[c], rel=1e-9)


def test_profile_snapshot_keeps_newest(spark, small_landing, scratch):
    from bourse.operators import ingest

    fundamentals = ingest.load_fundamentals(read_landed(spark, small_landing, "company_profiles"))
    store = incremental.profile_store(spark, scratch + "/profiles", buckets=4)
    for b in reversed(incremental.time_batches(fundamentals, "ingestion_time", 3)):
        incremental.upsert_profiles(store, b)
    snap = store.read()
    newest = fundamentals.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.max("ingestion_time").alias("t"))
    assert rows_of(snap, ["ticker", "ingestion_time"]) == rows_of(newest, ["ticker", "t"])


def test_validation_splits_bronze_and_quarantine(spark, small_landing, scratch):
    lake = Lake(scratch)
    failing = pipeline.validate_price_bars(spark, small_landing, lake)
    passing = pipeline.read_bronze_prices(spark, lake)
    landed = read_landed(spark, small_landing, "price_bars").count()
    assert failing.count() + passing.count() == landed
    assert failing.where(F.size("reasons") == 0).count() == 0


def test_landed_file_is_read_with_declared_schema(spark, small_landing):
    df = read_landed(spark, small_landing, "price_bars")
    assert df.schema == schemas.PRICE_BARS
    assert pq.ParquetFile(os.path.join(small_landing, "price_bars.parquet")).metadata.num_rows == df.count()
    assert not exists(spark, os.path.join(small_landing, "no_such_table.parquet"))
