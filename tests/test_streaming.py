"""Streams over landed files: several batches, any order, restarts and replays."""

import os

import pyarrow.parquet as pq
import pytest

from bourse.operators import cleaning
from bourse.plans import incremental
from bourse.sources import schemas
from bourse.sources.landed import read_landed, stream_landed
from bourse.sources.storage import BucketedTable, LoadLog
from bourse.streaming import bars as streams


def land_in_parts(small_landing, folder, parts, order):
    """Split the landed price file into ``parts`` files and land them in ``order``."""
    table = pq.read_table(os.path.join(small_landing, "price_bars.parquet"))
    landing = os.path.join(folder, "landing")
    target = os.path.join(landing, "price_bars.parquet")
    os.makedirs(target, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    return landing, target, [chunks[i] for i in order]


def rows_of(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_bronze_stream_survives_restart(spark, small_landing, scratch):
    landing, target, chunks = land_in_parts(small_landing, scratch, 3, [2, 0, 1])
    bronze, ckpt = LoadLog(spark, os.path.join(scratch, "bronze"), schemas.PRICE_BARS), os.path.join(scratch, "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(target, f"part-{i}.parquet"))
        # Each run stops after the files present; the next run resumes from the checkpoint.
        streams.stream_to_bronze(stream_landed(spark, landing, "price_bars"), bronze, ckpt)
    # A further run with nothing new adds nothing.
    streams.stream_to_bronze(stream_landed(spark, landing, "price_bars"), bronze, ckpt)
    expected = read_landed(spark, small_landing, "price_bars")
    assert rows_of(bronze.read(), schemas.PRICE_COLUMNS) == rows_of(expected, schemas.PRICE_COLUMNS)


def test_silver_stream_matches_batch_silver(spark, small_landing, scratch):
    landing, target, chunks = land_in_parts(small_landing, scratch, 3, [1, 2, 0])
    store = incremental.silver_store(spark, os.path.join(scratch, "silver"), buckets=8)
    ckpt = os.path.join(scratch, "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(target, f"part-{i}.parquet"))
        streams.stream_silver(stream_landed(spark, landing, "price_bars"), store, ckpt)
    expected = cleaning.silver_prices(read_landed(spark, small_landing, "price_bars"))
    assert rows_of(store.read(), schemas.SILVER_COLUMNS) == rows_of(expected, schemas.SILVER_COLUMNS)


def test_latest_bar_and_daily_volume_streams(spark, small_landing, scratch):
    landing, target, chunks = land_in_parts(small_landing, scratch, 2, [1, 0])
    latest = BucketedTable(spark, os.path.join(scratch, "latest"), ["ticker"], streams.LATEST_BAR, 4)
    winners = BucketedTable(spark, os.path.join(scratch, "winners"), ["date"], streams.WINNERS, 8)
    daily = BucketedTable(spark, os.path.join(scratch, "daily"), ["date"], streams.DAILY_DOLLAR_VOLUME, 8)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(target, f"part-{i}.parquet"))
        streams.stream_latest_bar(stream_landed(spark, landing, "price_bars"), latest, os.path.join(scratch, "c1"))
        streams.stream_daily_dollar_volume(
            stream_landed(spark, landing, "price_bars"), winners, daily, os.path.join(scratch, "c2")
        )
    silver = cleaning.latest_copies(read_landed(spark, small_landing, "price_bars"))
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    expected_latest = silver.withColumn("rn", F.row_number().over(w)).where("rn = 1")
    cols = streams.LATEST_BAR.fieldNames()
    assert rows_of(latest.read(), cols) == rows_of(expected_latest, cols)
    expected_daily = streams.daily_totals(silver)
    got = {r.date: r for r in daily.read().collect()}
    exp = expected_daily.collect()
    assert len(got) == len(exp)
    for r in exp:
        assert got[r.date].tickers == r.tickers
        assert got[r.date].dollar_volume == pytest.approx(r.dollar_volume, rel=1e-9)
