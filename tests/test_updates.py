"""Updates that touch only what a batch changes, and stored tables that readers can skip through."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators import dashboard, ingest
from bourse.plans import incremental, pipeline
from bourse.sources.landed import read_landed, stream_landed
from bourse.sources.storage import BUCKET, BucketedTable, Lake
from bourse.streaming import bars as streams


def figures_by_choice(rows):
    """The figures of each choice; -1 stands for a missing one."""
    return {(r.sector, r.ticker): [-1.0 if v is None else v for v in tuple(r)[2:]] for r in rows.collect()}


def test_figures_follow_each_landed_file_and_company_change(spark, small_landing, scratch):
    landing = f"{scratch}/landing"
    prices = f"{landing}/price_bars.parquet"
    os.makedirs(prices)
    bars = pq.read_table(f"{small_landing}/price_bars.parquet")
    profiles = read_landed(spark, small_landing, "company_profiles")
    half = bars.num_rows // 2
    # At first, the companies of some tickers are unknown.
    profiles.where("ticker < 'M'").write.parquet(f"{landing}/company_profiles.parquet")
    for number, part in enumerate([bars.slice(0, half), bars.slice(half)]):
        pq.write_table(part, f"{prices}/{number}.parquet")
        if number:
            profiles.where("ticker >= 'M' or ticker is null").write.mode("append").parquet(f"{landing}/company_profiles.parquet")
        found = figures_by_choice(jobs.dashboard_figures(spark, landing, f"{scratch}/store"))
        expected = figures_by_choice(dashboard.slices(jobs.analysis_view(spark, landing)))
        assert set(found) == set(expected) and len(found) > 3
        for choice, values in expected.items():
            assert found[choice] == pytest.approx(values, rel=1e-9)
    again = figures_by_choice(jobs.dashboard_figures(spark, landing, f"{scratch}/store"))
    assert again == found


def test_unchanged_days_keep_their_stored_figures(spark, small_landing, scratch):
    bronze = ingest.bronze_prices(read_landed(spark, small_landing, "price_bars")).where("ticker is not null")
    store = incremental.volatility_store(spark, f"{scratch}/store", buckets=1)
    incremental.refresh_volatility(store, bronze)
    rows = store.read().count()
    # Marked figures show which rows are computed again.
    marked = store.read().withColumn("rolling_volatility", F.lit(-1.0))
    marked.write.parquet(f"{scratch}/marked")
    store.replace_buckets([0], spark.read.parquet(f"{scratch}/marked"))
    bar = bronze.where("bar_close > 0").orderBy(F.desc("ingestion_time"), "ticker", "bar_date").limit(1)
    chosen = bar.first()
    restated = bar.withColumn("bar_close", F.col("bar_close") * 2).withColumn("ingestion_time", F.expr("ingestion_time + interval 1 day"))
    incremental.refresh_volatility(store, restated.unionByName(bronze.where(F.col("ticker") != chosen.ticker)))
    later = (F.col("ticker") == chosen.ticker) & (F.col("date") >= F.date_trunc("day", F.lit(chosen.bar_date)).cast("timestamp_ntz"))
    assert store.read().count() == rows
    assert store.read().where(~later & ~F.col("rolling_volatility").eqNullSafe(F.lit(-1.0))).isEmpty()
    assert store.read().where(later & F.col("rolling_volatility").eqNullSafe(F.lit(-1.0))).isEmpty()


def test_a_batch_of_one_month_leaves_the_others(spark, small_landing, scratch):
    bars = read_landed(spark, small_landing, "price_bars")
    table = lambda name, schema: BucketedTable(spark, f"{scratch}/{name}", ["date"], schema, bucket=streams.by_month())
    winners, daily = table("winners", streams.WINNERS), table("daily", streams.DAILY_DOLLAR_VOLUME)

    def land(rows):
        rows.write.mode("append").parquet(f"{scratch}/landing/price_bars.parquet")
        stream = stream_landed(spark, f"{scratch}/landing", "price_bars")
        streams.stream_daily_dollar_volume(stream, winners, daily, f"{scratch}/checkpoint")
        return daily._versions()

    first = land(bars)
    second = land(bars.where("bar_date >= '2026-03-01' and bar_date < '2026-04-01'"))
    assert len(first) > 12
    assert [m for m in first if first[m] != second[m]] == [2026 * 12 + 3]


def test_readers_of_one_company_skip_most_of_the_fact(spark, small_landing, scratch):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        builds = pipeline.refresh(spark, small_landing, Lake(scratch))
    finally:
        spark.conf.set(name, before)
    files = glob.glob(f"{builds.table_path(builds.current(), pipeline.GOLD_FACT)}/*.parquet")
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files]
    keys = [next(g.column(i).statistics for i in range(g.num_columns) if g.column(i).path_in_schema == "company_key") for g in groups]
    wanted = keys[0].min
    assert len(files) >= 4
    assert sum(k.min <= wanted <= k.max for k in keys) <= len(files) // 2


def shuffles_of_a_second_batch(store, update, bars, monkeypatch):
    """Keys of the shuffles that merge a batch into stored rows, the write included."""
    update(store, bars)
    plans = []
    write = store.replace_buckets

    def watched(ids, content):
        plans.append(content._jdf.queryExecution().executedPlan().toString())
        assert BUCKET in content.columns
        write(ids, content)

    monkeypatch.setattr(store, "replace_buckets", watched)
    update(store, bars)
    return [line.split("hashpartitioning(")[1].split("#")[0] for line in plans[0].splitlines() if "Exchange" in line]


def test_stored_volatility_is_shuffled_once_per_batch(spark, small_landing, scratch, monkeypatch):
    bars = ingest.bronze_prices(read_landed(spark, small_landing, "price_bars"))
    store = incremental.volatility_store(spark, f"{scratch}/store", buckets=4)
    # The batch is reduced to one copy per ticker and day, then joins the stored rows in their buckets.
    assert shuffles_of_a_second_batch(store, incremental.refresh_volatility, bars, monkeypatch) == ["bucket", "ticker"]


def test_stored_silver_is_shuffled_once_per_batch(spark, small_landing, scratch, monkeypatch):
    bars = ingest.bronze_prices(read_landed(spark, small_landing, "price_bars"))
    store = incremental.silver_store(spark, f"{scratch}/store", buckets=4)
    assert shuffles_of_a_second_batch(store, incremental.upsert_silver, bars, monkeypatch) == ["bucket", "ticker"]


def test_stored_buckets_are_compressed_well(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/table", ["id"], spark.range(0).schema, buckets=2)
    table.upsert(spark.range(100), lambda rows: rows)
    files = glob.glob(f"{scratch}/table/version=*/bucket=*/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
