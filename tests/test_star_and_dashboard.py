"""Hand-made cases for the star schema and the dashboard panels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.functions import labels
from bourse.functions.columns import key_to_date
from bourse.operators import dashboard, keys, star


def test_dim_date_names(spark):
    silver = spark.createDataFrame([(dt.datetime(2024, 1, 3),)], "date timestamp_ntz")
    row = star.dim_date(silver).first()
    assert (row.date_key, row.year, row.month, row.month_name, row.quarter, row.day_name) == (
        20240103, 2024, 1, "January", 1, "Wednesday",
    )


def test_key_to_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([(20240229,), (20240230,)], "k int")
    assert [r.d for r in df.select(key_to_date("k").alias("d")).collect()] == [dt.date(2024, 2, 29), None]


@pytest.mark.parametrize("small_rows", [0, 10_000])
def test_dense_key_runs_one_to_n_in_order(spark, scratch, small_rows):
    # small_rows 0 forces the distributed numbering; 10,000 lets this table be numbered in one task.
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("s"))
    out = keys.dense_key(df, [F.asc("v")], "k", scratch + "/keys", small_rows=small_rows).collect()
    assert sorted(r.k for r in out) == list(range(1, 5001))
    assert all(r.k == r.v + 1 for r in out)


def test_fact_fans_out_per_company_row(spark, scratch):
    silver = spark.createDataFrame(
        [(dt.datetime(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, "A", dt.datetime(2024, 1, 9), None) for d in (1, 2, 3)]
        + [(dt.datetime(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, 1, "B", dt.datetime(2024, 1, 9), None)],
        "date timestamp_ntz, open_price double, high_price double, low_price double, close_price double, "
        "volume bigint, ticker string, ingestion_time timestamp_ntz, daily_return double",
    )
    companies = spark.createDataFrame(
        [("A", "Alpha", dt.datetime(2024, 1, 1)), ("A", "Alpha", dt.datetime(2024, 2, 1))],
        "ticker string, company_name string, ingestion_time timestamp_ntz",
    )
    for c in star.COMPANY_KEY_ORDER:
        if c not in companies.columns:
            companies = companies.withColumn(c, F.lit(None).cast("string"))
    dim = star.dim_company(companies, scratch + "/k")
    fact = star.fact_performance(silver, dim)
    assert fact.count() == 6
    # A day traded only by a ticker with no company is in the date dimension, not the fact.
    unused = star.dim_date(silver).join(fact.select("date_key").distinct(), "date_key", "left_anti")
    assert [r.date_key for r in unused.collect()] == [20240104]


def view_rows(spark):
    schema = (
        "date_key int, company_key bigint, open_price double, high_price double, low_price double, "
        "close_price double, volume bigint, daily_return double"
    )
    fact = spark.createDataFrame(
        [(20240101 + i, k, 1.0, 1.0, 1.0, 10.0 + i, 100, 0.01 * i) for k in (1, 2, 9) for i in range(3)], schema
    )
    dim = spark.createDataFrame(
        [(1, "A", "Alpha", "Energy"), (2, "B", "Beta", None)],
        "company_key bigint, ticker string, company_name string, sector string",
    )
    return dashboard.analysis_view(fact, dim)


def test_unknown_company_gets_display_defaults(spark):
    rows = view_rows(spark).where(F.col("ticker") == "TICKER").collect()
    assert len(rows) == 3
    assert {(r.company_name, r.sector) for r in rows} == {("Unknown Asset", "Technology")}


def test_kpis_of_empty_slice(spark):
    view = dashboard.slice_view(view_rows(spark), sector="Nowhere")
    row = dashboard.kpis(view).first()
    assert row.total_volume_m == 0.0
    assert row.avg_close is None and row.max_gain_pct is None


def test_cross_filter_narrows_trend_not_ranking(spark):
    view = view_rows(spark)
    assert dashboard.liquidity_ranking(view).count() == 3
    assert {r.ticker for r in dashboard.trend_series(dashboard.cross_filter(view, "A")).collect()} == {"A"}


def test_labels(spark):
    df = spark.createDataFrame([(-1.0, None, 1234567.891, 1234567)], "g double, v double, c double, n bigint")
    row = df.select(
        labels.percent("g", signed=True).alias("g"),
        labels.percent("v").alias("v"),
        labels.money("c", thousands=True).alias("c"),
        labels.count_text("n").alias("n"),
        labels.percent(F.lit(2.5), signed=True).alias("p"),
    ).first()
    assert (row.g, row.v, row.c, row.n, row.p) == ("-1.00%", None, "$1,234,567.89", "1,234,567", "+2.50%")


def test_slices_of_chosen_bars_equal_slices_of_the_whole_view(spark, small_landing):
    """Volatility too: a ticker keeps all its bars, whatever the sectors of its company rows."""
    view = jobs.analysis_view(spark, small_landing).cache()
    choices = view.groupBy("ticker").agg(F.countDistinct("sector").alias("n"), F.max("sector").alias("sector"))
    ticker, _, sector = choices.orderBy(F.desc("n"), "ticker").first()
    for choice in [(sector, "All"), ("All", ticker), (sector, ticker), ("no such sector", "All")]:
        expected = dashboard.trend_series(dashboard.slice_view(view, *choice))
        found = jobs.trend_series(spark, small_landing, *choice)
        assert found.count() == expected.count()
        assert found.exceptAll(expected).isEmpty()
    clicked = jobs.trend_series(spark, small_landing, clicked=ticker)
    assert clicked.exceptAll(dashboard.trend_series(view.where(view.ticker == ticker))).isEmpty() and not clicked.isEmpty()
    options = [tuple(r) for r in jobs.ticker_options(spark, small_landing).collect()]
    assert options == [tuple(r) for r in dashboard.ticker_options(view).collect()]
