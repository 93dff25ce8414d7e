"""Loads of landed files, one by one, repeated and stopped, and the accounts of what they loaded."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators import dashboard, ingest
from bourse.plans import pipeline
from bourse.sources.landed import read_landed
from bourse.sources.storage import Lake


@pytest.fixture()
def halves(small_landing, scratch):
    """A landing folder that holds half of the price bars, and a step that lands the rest."""
    bars = pq.read_table(os.path.join(small_landing, "price_bars.parquet"))
    folder = os.path.join(scratch, "landing", "price_bars.parquet")
    os.makedirs(folder)
    half = bars.num_rows // 2
    pq.write_table(bars.slice(0, half), f"{folder}/a.parquet")
    return os.path.dirname(folder), half, bars.num_rows, lambda: pq.write_table(bars.slice(half), f"{folder}/b.parquet")


def test_each_landed_file_is_loaded_once(spark, halves, scratch):
    landing, half, total, land_rest = halves
    store = f"{scratch}/store"
    assert jobs.ingest_price_bars(spark, landing, store).count() == half
    land_rest()
    assert jobs.ingest_price_bars(spark, landing, store).count() == total
    assert jobs.ingest_price_bars(spark, landing, store).count() == total


def test_rows_of_a_stopped_load_are_not_read(spark, halves, scratch):
    landing, half, total, land_rest = halves
    lake = Lake(f"{scratch}/store")
    log = pipeline.bronze_log(spark, lake)
    log.write(read_landed(spark, landing, "price_bars"), "stopped")
    assert log.read().count() == 0
    land_rest()
    assert pipeline.ingest_price_bars(spark, landing, lake).count() == total


def test_validation_and_plain_loads_share_the_log(spark, halves, scratch):
    landing, half, total, land_rest = halves
    lake = Lake(f"{scratch}/store")
    failing = pipeline.validate_price_bars(spark, landing, lake).count()
    land_rest()
    assert pipeline.ingest_price_bars(spark, landing, lake).count() == total - failing
    assert pipeline.validate_price_bars(spark, landing, lake).count() == failing


def test_streams_continue_in_a_kept_store(spark, halves, scratch):
    landing, half, total, land_rest = halves
    store = f"{scratch}/stream"
    assert jobs.stream_price_bars_to_bronze(spark, landing, store).count() == half
    land_rest()
    assert jobs.stream_price_bars_to_bronze(spark, landing, store).count() == total


def test_streams_and_loads_take_each_file_once(spark, halves, scratch):
    landing, half, total, land_rest = halves
    stream_first, load_first = f"{scratch}/stream first", f"{scratch}/load first"
    assert jobs.stream_price_bars_to_bronze(spark, landing, stream_first).count() == half
    assert jobs.ingest_price_bars(spark, landing, load_first).count() == half
    land_rest()
    for store in (stream_first, load_first):
        assert jobs.ingest_price_bars(spark, landing, store).count() == total
        assert jobs.stream_price_bars_to_bronze(spark, landing, store).count() == total


def test_wide_downloads_become_rows(spark, scratch):
    # Made-up prices; two tickers differ only in case, one has no volume column, one no value on the second day.
    headings = ["('Close', 'AB')", "('Close', 'ab')", "('Adj Close', 'AB')", "('Volume', 'AB')", "('Close', \"O'X \")", "note", "('Date', '')"]
    nan = float("nan")
    days = [dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)]
    rows = [(1.5, 2.5, 1.25, 10.0, None, "x", days[0]), (nan, 3.5, None, nan, 4.5, "y", days[1])]
    types = ["double"] * 5 + ["string", "timestamp_ntz"]
    wide = spark.createDataFrame(rows, ", ".join(f"c{i} {t}" for i, t in enumerate(types))).toDF(*headings)
    loaded = pipeline.load_wide_downloads(spark, [wide, wide.limit(0)], Lake(scratch))
    found = loaded.select("ticker", "bar_date", "bar_open", "bar_close", "adj_close", "bar_volume").collect()
    assert sorted(map(tuple, found)) == [
        ("AB", days[0], None, 1.5, 1.25, 10),
        ("O'X ", days[1], None, 4.5, None, None),
        ("ab", days[0], None, 2.5, None, None),
        ("ab", days[1], None, 3.5, None, None),
    ]
    assert loaded.where("ingestion_time is null").count() == 0
    with pytest.raises(ValueError, match="Date"):
        ingest.flatten_download(wide.drop("('Date', '')"))


def test_many_wide_downloads_are_read_in_one_pass(spark, scratch):
    # Made-up volumes, each too large to be exact in floating point, in 300 downloads of two tickers.
    count, volume = 300, 2**60 + 1
    numbers = spark.range(count).selectExpr("cast(id as int) as download")
    heading = lambda field, letter: F.concat(F.lit(f"('{field}', '{letter}"), F.col("download").cast("string"), F.lit("')"))
    headings = numbers.select("download", F.array(F.lit("Date"), heading("Volume", "A"), heading("Close", "B")).alias("headings"))
    cells = F.array(F.lit("2025-01-02"), (F.col("download") + F.lit(volume)).cast("string"), F.lit("1.5"))
    downloads = ingest.Downloads(headings, numbers.select("download", cells.alias("cells")))
    assert "Union" not in ingest.flatten_downloads(downloads)._jdf.queryExecution().optimizedPlan().toString()
    found = {r.ticker: (r.bar_close, r.bar_volume) for r in pipeline.load_wide_downloads(spark, downloads, Lake(scratch)).collect()}
    assert found == {f"A{n}": (None, volume + n) for n in range(count)} | {f"B{n}": (1.5, None) for n in range(count)}


def test_downloads_are_stamped(spark, small_landing, scratch):
    bars = read_landed(spark, small_landing, "price_bars").where("ticker is not null")
    downloads = bars.withColumnRenamed("ticker", "label").drop("ingestion_time")
    loaded = pipeline.load_price_downloads(spark, downloads, Lake(scratch))
    assert loaded.count() == bars.count()
    assert loaded.select("ingestion_time").distinct().count() == 1
    kept = [c for c in bars.columns if c != "ingestion_time"]
    assert loaded.select(kept).exceptAll(bars.select(kept)).count() == 0


def test_reconciliation_adds_up_and_finds_lost_rows(spark, small_landing, scratch):
    report = jobs.layer_reconciliation(spark, small_landing)
    bars = read_landed(spark, small_landing, "price_bars")
    assert report.agg(F.sum("bronze_rows")).first()[0] == bars.count()
    assert report.agg(F.sum("no_ticker_rows")).first()[0] == bars.where("ticker is null").count()
    lake = Lake(scratch)
    builds = pipeline.refresh(spark, small_landing, lake)
    bronze = pipeline.read_bronze_prices(spark, lake)
    silver = spark.read.parquet(lake.path("silver", pipeline.SILVER_PRICES))
    companies, fact = builds.read(pipeline.GOLD_DIM_COMPANY), builds.read(pipeline.GOLD_FACT)
    one = silver.where("close_price > 0").orderBy("ticker", "date").first()
    chosen = (F.col("ticker") == one.ticker) & (F.col("date") == one.date)
    shared = companies.groupBy("ticker").count().where("count > 1").join(companies, "ticker").join(fact, "company_key").first()
    lost_fact = (F.col("company_key") == shared.company_key) & (F.col("date_key") == shared.date_key)
    changed = {
        "no silver": (silver.limit(0), fact),
        "a lost silver row": (silver.where(~chosen), fact),
        "a repeated silver row": (silver.unionByName(silver.where(chosen)), fact),
        "an altered silver row": (silver.withColumn("close_price", F.when(chosen, 0.01).otherwise(F.col("close_price"))), fact),
        "one of a company's fact rows": (silver, fact.where(~lost_fact)),
    }
    for number, (stored, facts) in enumerate(changed.values()):
        with pytest.raises(ValueError, match="unaccounted"):
            pipeline.reconcile_layers(bronze, stored, companies, facts, f"{scratch}/report-{number}")


def test_slices_equal_the_sliced_view(spark, small_landing):
    cells = {(r.sector, r.ticker): r for r in jobs.dashboard_slices(spark, small_landing).collect()}
    view = jobs.analysis_view(spark, small_landing).cache()
    choices = {(r.sector, r.ticker) for r in view.select("sector", "ticker").distinct().collect()}
    assert set(cells) == choices | {(s, None) for s, _ in choices} | {(None, t) for _, t in choices} | {(None, None)}
    for choice in [(None, None), *sorted(choices)[:2], (sorted(choices)[0][0], None)]:
        expected = dashboard.kpis(dashboard.slice_view(view, *choice)).first()
        assert tuple(cells[choice])[2:7] == pytest.approx(tuple(expected))
    empty = dashboard.slices(view.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(None, None, None, 0.0, None, None, None, 0.0)]


def test_stored_gold_is_built_once(spark, small_landing):
    assert jobs.stored_gold(spark, small_landing).current() == jobs.stored_gold(spark, small_landing).current()
