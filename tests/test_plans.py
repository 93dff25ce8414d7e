"""Physical plans: no Python UDFs, pushdown to the scan, no price-sized single partition."""

from bourse import jobs
from bourse.operators import ingest
from bourse.sources.landed import read_landed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_queries(spark, small_landing):
    for name in ["silver_prices_all_loads", "analysis_view", "rolling_volatility", "ingest_company_profiles"]:
        text = plan_text(getattr(jobs, name)(spark, small_landing))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_filters_and_columns_reach_the_scan(spark, small_landing):
    bars = read_landed(spark, small_landing, "price_bars")
    q = bars.where(bars.ticker == "ZQIX").select("bar_date", "bar_close")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ZQIX)]" in text
    assert "ReadSchema: struct<bar_date:timestamp_ntz,bar_close:double,ticker:string>" in text


def test_copies_are_reduced_before_the_shuffle(spark, small_landing):
    from bourse.operators import cleaning

    text = plan_text(cleaning.latest_copies(ingest.bronze_prices(read_landed(spark, small_landing, "price_bars"))))
    # A partial aggregate runs below the exchange on (ticker, date).
    assert text.count("partial_max(") >= 1


def test_no_single_partition_exchange_on_prices(spark, small_landing):
    for name in ["silver_prices_all_loads", "rolling_volatility", "fact_performance"]:
        text = plan_text(getattr(jobs, name)(spark, small_landing))
        assert "SinglePartition" not in text, name


def _is_broadcast(df):
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_sized_broadcast_bounds_rows_and_measured_bytes(spark):
    from bourse.plans.joins import measured_size, sized_broadcast

    narrow = spark.createDataFrame([(i, f"t{i}") for i in range(3)], "k long, name string")
    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(3)], "k long, name string")
    rows, size = measured_size(wide)
    assert rows == 3 and size >= 3 * 1000
    assert _is_broadcast(sized_broadcast(narrow, max_rows=3, max_bytes=1000))
    assert not _is_broadcast(sized_broadcast(narrow, max_rows=2, max_bytes=1000))
    assert not _is_broadcast(sized_broadcast(wide, max_rows=3, max_bytes=1000))
    empty = spark.createDataFrame([], "k long, tags array<string>")
    assert measured_size(empty) == (0, 0)
    assert _is_broadcast(sized_broadcast(empty))


def test_selections_filter_the_scan(spark, small_landing):
    text = plan_text(jobs.dashboard_kpis(spark, small_landing, ticker="ZQIX"))
    scans = [line for line in text.splitlines() if "bar_close" in line and "PushedFilters" in line]
    assert scans and all("EqualTo(ticker,ZQIX)" in line for line in scans)
    # For tickers known from a table, the join stands below the aggregate that reduces copies.
    for chosen in [jobs.dashboard_kpis(spark, small_landing, sector="Energy"), jobs.watchlist_performance(spark, small_landing)]:
        text = plan_text(chosen)
        assert text.index("partial_max(") < text.index("LeftSemi") < text.rindex("price_bars")
    assert "bar_close" not in plan_text(jobs.ticker_options(spark, small_landing))
