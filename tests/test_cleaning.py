"""Hand-made cases for returns, copies and volatility."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bourse.operators import cleaning, dashboard
from bourse.sources import schemas

LOAD = dt.datetime(2024, 6, 1, 12, 0)


def bars(spark, rows):
    """rows: (ticker, day offset, close, ingestion offset in hours, volume)."""
    base = dt.datetime(2024, 1, 1)
    data = [
        (base + dt.timedelta(days=d), c, c, c, c, c, v, t, LOAD + dt.timedelta(hours=h))
        for t, d, c, h, v in rows
    ]
    return spark.createDataFrame(data, schemas.PRICE_BARS)


def returns(df):
    return [r.daily_return for r in df.orderBy("ticker", "date").collect()]


def approx(xs):
    return [None if x is None else pytest.approx(x) for x in xs]


CLOSES = [100.0, 125.0, None, 250.0, 0.0, 50.0]


def test_forward_filled_returns(spark):
    df = bars(spark, [("A", i, c, 0, 10) for i, c in enumerate(CLOSES)])
    assert returns(cleaning.silver_prices(df)) == approx([None, 0.25, 0.0, 1.0, -1.0, None])


def test_returns_without_fill(spark):
    df = bars(spark, [("A", i, c, 0, 10) for i, c in enumerate(CLOSES)])
    assert returns(cleaning.returns_without_fill(df)) == approx([None, 0.25, None, None, -1.0, None])


def test_nan_close_counts_as_missing(spark):
    df = bars(spark, [("A", 0, 1.0, 0, 1), ("A", 1, float("nan"), 0, 1), ("A", 2, 2.0, 0, 1)])
    out = cleaning.silver_prices(df).orderBy("date").collect()
    assert out[1].close_price is None
    assert [r.daily_return for r in out] == approx([None, 0.0, 1.0])


def test_latest_copy_wins_and_restatement_replaces(spark):
    df = bars(
        spark,
        [
            ("A", 0, 100.0, 0, 5),
            ("A", 0, 101.0, 5, 6),  # a later load restates the close
            ("A", 1, 110.0, 0, 7),
            ("A", 1, 120.0, 0, 7),  # same load time: the larger close wins
            ("A", 1, None, 0, 9),
        ],
    )
    out = cleaning.silver_prices(df).orderBy("date").collect()
    assert [r.close_price for r in out] == [101.0, 120.0]
    assert out[1].daily_return == pytest.approx(120.0 / 101.0 - 1)


def test_tickers_compare_exactly_and_null_tickers_drop(spark):
    df = bars(spark, [("A", 0, 1.0, 0, 1), ("a", 0, 2.0, 0, 1), ("A ", 0, 3.0, 0, 1), (None, 0, 4.0, 0, 1)])
    assert sorted(r.ticker for r in cleaning.silver_prices(df).collect()) == ["A", "A ", "a"]


def test_all_loads_keeps_every_row_and_repeats_get_zero(spark, scratch):
    df = bars(spark, [("A", 0, 100.0, 0, 1), ("A", 1, 125.0, 0, 1), ("A", 0, 100.0, 24, 1), ("A", 1, 125.0, 24, 1)])
    out = cleaning.silver_prices_all_loads(df, scratch).orderBy("date", "ingestion_time").collect()
    assert [r.daily_return for r in out] == approx([None, 0.0, 0.25, 0.0])


def test_all_loads_exact_duplicates_and_null_ticker(spark, scratch):
    rows = [("A", 0, 100.0, 0, 1)] * 5 + [("A", 1, 110.0, 0, 1)] + [(None, 0, 1.0, 0, 1)]
    out = cleaning.silver_prices_all_loads(bars(spark, rows), scratch)
    got = sorted((r.ticker or "", -1.0 if r.daily_return is None else round(r.daily_return, 9)) for r in out.collect())
    assert got == [("", -1.0), ("A", -1.0), ("A", 0.0), ("A", 0.0), ("A", 0.0), ("A", 0.0), ("A", 0.1)]


def test_all_loads_large_runs_expand_in_chunks(spark, scratch, monkeypatch):
    monkeypatch.setattr(cleaning, "EXPAND_CHUNK", 3)
    rows = [("A", 0, 100.0, 0, 1)] * 10 + [("A", 1, 120.0, 0, 1)] * 7
    out = cleaning.silver_prices_all_loads(bars(spark, rows), scratch)
    vals = sorted((r.date.day, r.daily_return is None, r.daily_return) for r in out.collect())
    assert len(vals) == 17
    assert sum(1 for v in vals if v[1]) == 1
    assert sum(1 for v in vals if v[2] == pytest.approx(0.2)) == 1


def test_rolling_volatility_needs_thirty_returns(spark):
    closes = [100.0]
    for i in range(32):
        closes.append(closes[-1] * (1.01 if i % 2 == 0 else 0.99))
    df = bars(spark, [("A", i, c, 0, 1) for i, c in enumerate(closes)])
    silver = cleaning.silver_prices(df)
    # Replace the returns with exact alternating values.
    silver = silver.withColumn(
        "daily_return",
        F.when(F.col("date") == F.lit(dt.datetime(2024, 1, 1)), None).otherwise(
            F.when(F.dayofyear("date") % 2 == 0, 0.01).otherwise(-0.01)
        ),
    )
    out = dashboard.price_volatility(silver).orderBy("date").collect()
    vols = [r.rolling_volatility for r in out]
    assert all(v is None for v in vols[:30])
    expected = math.sqrt(30 / 29 * 252)
    assert vols[30] == pytest.approx(expected, rel=1e-6)
    assert vols[31] == pytest.approx(expected, rel=1e-6)


def test_clean_companies_keeps_fetches_and_empty_tickers(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("A", t1), ("A", t1), ("A", t2), (None, t1), ("", t1)]
    df = spark.createDataFrame(rows, "ticker string, ingestion_time timestamp_ntz")
    out = sorted((r.ticker, r.ingestion_time) for r in cleaning.clean_companies(df).collect())
    assert out == [("", t1), ("A", t1), ("A", t2)]


def test_standardize_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Adj Close` int, adj_close int")
    with pytest.raises(ValueError):
        cleaning.standardize_names(df)
