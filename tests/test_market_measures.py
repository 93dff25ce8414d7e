"""Hand-made cases for liquidity trend, benchmark beta and sector correlation."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import types as T

from bourse import jobs
from bourse.operators import cleaning, insights
from bourse.sources import schemas

BASE = dt.datetime(2024, 1, 1)
LOAD = dt.datetime(2024, 6, 1, 12, 0)


def silver(spark, rows):
    """rows: (ticker, day offset, close, volume, daily_return)."""
    data = [
        (BASE + dt.timedelta(days=d), c, c, c, c, v, t, LOAD, r)
        for t, d, c, v, r in rows
    ]
    return spark.createDataFrame(data, schemas.SILVER_PRICES)


def test_liquidity_trend_waits_for_full_frames(spark):
    # 45 days of ticker A; day 10 has no volume, so frames that hold it are incomplete.
    rows = [("A", d, 10.0 + d, None if d == 10 else 100 + d, None) for d in range(45)]
    rows.append(("B", 0, None, 5, None))  # a lone row with no close
    out = insights.liquidity_trend(silver(spark, rows), window=5).orderBy("ticker", "date").collect()
    a = [r for r in out if r.ticker == "A"]
    dv = [None if d == 10 else (10.0 + d) * (100 + d) for d in range(45)]
    for i, r in enumerate(a):
        assert r.dollar_volume == (None if dv[i] is None else pytest.approx(dv[i]))
        frame = dv[max(0, i - 4) : i + 1]
        full = len(frame) == 5 and None not in frame
        expected = sum(frame) / 5 if full else None
        assert r.avg_dollar_volume == (None if expected is None else pytest.approx(expected))
        prior = a[i - 5].avg_dollar_volume if i >= 5 else None
        assert r.prior_avg_dollar_volume == prior
        if expected is None or prior is None:
            assert r.liquidity_change is None
        else:
            assert r.liquidity_change == pytest.approx(expected / prior - 1)
    b = [r for r in out if r.ticker == "B"]
    assert len(b) == 1 and b[0].dollar_volume is None and b[0].avg_dollar_volume is None


def test_benchmark_beta_matches_numpy(spark, scratch):
    rng = np.random.default_rng(7)
    bench = rng.normal(0, 0.01, 60)
    noise = rng.normal(0, 0.002, 60)
    rows = [("IDX", d, 1.0, 1, float(bench[d])) for d in range(60)]
    # X follows the benchmark with beta 1.5; it misses some days and has a NULL return.
    x_days = [d for d in range(60) if d % 7 != 3]
    rows += [("X", d, 1.0, 1, None if d == 5 else float(1.5 * bench[d] + noise[d])) for d in x_days]
    rows += [("FLAT", d, 1.0, 1, 0.0) for d in range(60)]  # constant returns
    rows += [("SHORT", d, 1.0, 1, 0.01) for d in range(10)]  # too few common days
    out = {r.ticker: r for r in insights.benchmark_beta(silver(spark, rows), "IDX", scratch + "/bench", min_days=30).collect()}
    assert set(out) == {"X", "FLAT"}
    used = [d for d in x_days if d != 5]
    xr = np.array([1.5 * bench[d] + noise[d] for d in used])
    br = bench[used]
    cov = np.cov(xr, br, ddof=1)
    assert out["X"].n_days == len(used)
    assert out["X"].beta == pytest.approx(cov[0, 1] / cov[1, 1])
    assert out["X"].correlation == pytest.approx(cov[0, 1] / math.sqrt(cov[0, 0] * cov[1, 1]))
    assert out["X"].benchmark == "IDX"
    assert out["FLAT"].beta is None and out["FLAT"].correlation is None


def test_volume_spikes_need_a_full_positive_baseline(spark):
    vols = [100] * 25 + [400, 250, 400]  # day 25 is 4x its baseline, day 26 about 2.2x, day 27 about 3.3x
    rows = [("A", d, 10.0, v, 0.01 * d) for d, v in enumerate(vols)]
    # B: day 22 has a missing volume (day 5) in its baseline, so it is no spike; day 27 is one.
    b_vols = [None if d == 5 else 10 for d in range(22)] + [100, 10, 10, 10, 10, 100]
    rows += [("B", d, 10.0, v, None) for d, v in enumerate(b_vols)]
    rows += [("Z", d, 10.0, 0, None) for d in range(20)] + [("Z", 20, 10.0, 50, None)]  # zero baseline
    got = {(r.ticker, r.date.day - 1): r for r in insights.volume_spikes(silver(spark, rows), window=20).collect()}
    assert set(got) == {("A", 25), ("A", 27), ("B", 27)}
    assert got[("A", 25)].volume_ratio == pytest.approx(4.0)
    assert got[("A", 25)].daily_return == pytest.approx(0.25)
    baseline = (18 * 100 + 400 + 250) / 20
    assert got[("A", 27)].avg_prior_volume == pytest.approx(baseline)
    assert got[("A", 27)].volume_ratio == pytest.approx(400 / baseline)
    assert got[("B", 27)].avg_prior_volume == pytest.approx((19 * 10 + 100) / 20)


def test_risk_adjusted_returns_per_year(spark):
    rets = [0.01, -0.02, 0.03, 0.005]
    rows = [("A", d, 1.0, 1, r) for d, r in enumerate(rets)]
    rows += [("A", 400, 1.0, 1, 0.02)]  # the only return of 2025
    rows += [("C", d, 1.0, 1, 0.01) for d in range(5)]  # constant returns
    rows += [("C", 5, 1.0, 1, None)]
    got = {(r.ticker, r.year): r for r in insights.risk_adjusted_returns(silver(spark, rows)).collect()}
    assert set(got) == {("A", 2024), ("C", 2024)}
    x = np.array(rets)
    a = got[("A", 2024)]
    assert a.n_returns == 4
    assert a.annual_return == pytest.approx(x.mean() * 252)
    assert a.annual_volatility == pytest.approx(x.std(ddof=1) * math.sqrt(252))
    assert a.sharpe_ratio == pytest.approx(x.mean() / x.std(ddof=1) * math.sqrt(252))
    c = got[("C", 2024)]
    assert c.n_returns == 5 and c.sharpe_ratio is None


def test_statement_growth_uses_latest_values_without_filling(spark):
    from bourse.operators.statements import latest_values, statement_growth

    schema = "ticker string, period_end date, period_type string, metric string, value double, currency string, fetched_at timestamp_ntz"
    d = dt.date
    t1, t2 = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1)
    rows = [
        ("A", d(2021, 12, 31), "annual", "Net Income", -100.0, "USD", t1),
        ("A", d(2022, 12, 31), "annual", "Net Income", -40.0, "USD", t1),
        ("A", d(2022, 12, 31), "annual", "NetIncome", -50.0, "USD", t2),  # later restatement, other spelling
        ("A", d(2023, 12, 31), "annual", "Net Income", float("nan"), "USD", t1),  # no usable value
        ("A", d(2024, 12, 31), "annual", "Net Income ", 0.0, "USD", t1),
        ("A", d(2025, 12, 31), "annual", "Net Income", 30.0, "USD", t1),
        ("A", d(2025, 3, 31), "quarterly", "Net Income", 5.0, "USD", t1),  # its own series
    ]
    out = statement_growth(latest_values(spark.createDataFrame(rows, schema)))
    got = {(r.period_type, r.period_end.year): r for r in out.collect()}
    assert len(got) == 6
    y22 = got[("annual", 2022)]
    assert (y22.value, y22.prev_value, y22.change) == (-50.0, -100.0, 50.0)
    assert y22.growth == pytest.approx(0.5)  # the loss narrowed
    assert got[("annual", 2023)].value is None and got[("annual", 2023)].growth is None
    assert got[("annual", 2024)].prev_value is None and got[("annual", 2024)].change is None
    assert got[("annual", 2025)].prev_value == 0.0 and got[("annual", 2025)].growth is None
    assert got[("annual", 2025)].change == 30.0
    assert got[("quarterly", 2025)].prev_value is None


def test_watchlist_entry_with_bars_only_before_its_start_keeps_a_row(spark):
    watch = spark.createDataFrame(
        [
            ("A", "core", dt.date(2024, 1, 20), dt.datetime(2024, 1, 1)),  # every bar of A precedes this
            ("B", "core", dt.date(2024, 1, 2), dt.datetime(2024, 1, 1)),
            ("B", "core", None, dt.datetime(2024, 1, 2)),  # a second entry without a start: whole history
            ("C", "core", None, dt.datetime(2024, 1, 1)),  # no bars at all
        ],
        "ticker string, list_name string, start_date date, added_at timestamp_ntz",
    )
    rows = [("A", d, 10.0 + d, 1, None) for d in range(5)] + [("B", d, 20.0 + d, 1, None) for d in range(5)]
    got = {r.ticker: r for r in insights.watchlist_performance(watch, silver(spark, rows)).collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["A"].start_date == dt.date(2024, 1, 20)
    assert got["A"].first_close is None and got["A"].last_close is None and got["A"].total_return is None
    assert got["B"].start_date is None
    assert (got["B"].first_close, got["B"].last_close) == (20.0, 24.0)
    assert got["B"].total_return == pytest.approx(0.2)
    assert got["C"].first_close is None


def _indicator_rows(spark, rows):
    """rows: (country_code, indicator, year, value, fetched day)."""
    schema = "country string, country_code string, indicator string, year bigint, value double, ingestion_time timestamp_ntz"
    data = [("C", cc, ind, y, v, dt.datetime(2025, 1, day)) for cc, ind, y, v, day in rows]
    return spark.createDataFrame(data, schema)


def test_indicator_change_needs_the_year_just_before(spark):
    from bourse.operators import indicators

    grid = _indicator_rows(
        spark,
        [
            ("GBR", "INFLATION", 2019, 2.0, 1),
            ("GBR", "INFLATION", 2020, 1.0, 1),
            ("GBR", "INFLATION", 2020, 1.5, 2),  # a later fetch revises 2020
            ("GBR", "INFLATION", 2022, 9.0, 1),  # 2021 is missing
            ("FRA", "INFLATION", 2021, 3.0, 1),  # another economy's series
        ],
    )
    got = {(r.country_code, r.year): r for r in indicators.indicator_yoy_change(grid).collect()}
    assert len(got) == 4
    assert got[("GBR", 2019)].prev_value is None
    assert (got[("GBR", 2020)].value, got[("GBR", 2020)].prev_value) == (1.5, 2.0)
    assert got[("GBR", 2020)].change == pytest.approx(-0.5)
    assert got[("GBR", 2022)].prev_value is None and got[("GBR", 2022)].change is None
    assert got[("FRA", 2021)].prev_value is None


def test_macro_resilience_compares_consecutive_years_only(spark):
    economy = _indicator_rows(
        spark,
        [
            ("GBR", "GDP_GROWTH", 2019, 2.0, 1),
            ("GBR", "GDP_GROWTH", 2020, -9.0, 1),  # fell
            ("GBR", "GDP_GROWTH", 2021, 7.0, 1),  # rose
            ("GBR", "INFLATION", 2022, 9.0, 1),  # 2022 has no GDP figure
            ("GBR", "GDP_GROWTH", 2023, 0.1, 1),  # 2022 missing: no comparison
        ],
    )
    performance = spark.createDataFrame(
        [("A", 2020, -0.2), ("A", 2021, 0.3), ("A", 2023, 0.05), ("A", 2019, 0.1), ("B", 2021, None)],
        "ticker string, year int, yearly_return double",
    )
    got = {r.ticker: r for r in insights.macro_resilience(performance, economy).collect()}
    a = got["A"]
    assert (a.years_down, a.years_other) == (1, 1)
    assert a.avg_return_down == pytest.approx(-0.2)
    assert a.avg_return_other == pytest.approx(0.3)
    assert (got["B"].years_down, got["B"].years_other) == (0, 0)


def test_sector_figures_are_summed_where_pairs_arise(spark, small_landing):
    plan = jobs.sector_correlation(spark, small_landing)._jdf.queryExecution().executedPlan().toString()
    above, product, _ = plan.partition("CartesianProduct")
    # Only partial sums of sector pairs are shuffled, never ticker pairs or their returns.
    assert product and above.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning" in above.split("partial_count")[0]


def test_blocks_of_returns_are_shuffled_once(spark, small_landing):
    plan = jobs.sector_correlation(spark, small_landing)._jdf.queryExecution().executedPlan().toString()
    product = plan.partition("CartesianProduct")[2]
    # Each side of the product deals series out to their blocks and gathers them there.
    assert product.count("- Exchange ") == 2


def test_returns_need_only_closes(spark):
    day = dt.datetime(2024, 1, 2)
    rows = [
        (BASE, 10.0, 1, "A", LOAD),
        (day, 12.0, 1, "A", LOAD),  # of two copies of one load the larger close wins, not the larger volume
        (day, 11.0, 9, "A", LOAD),
        (day, 99.0, 9, "A", LOAD - dt.timedelta(days=1)),
        (dt.datetime(2024, 1, 3), math.nan, 1, "A", LOAD),
        (BASE, 10.0, 1, None, LOAD),
    ]
    bronze = spark.createDataFrame(
        [(d, c, c, c, c, v, t, at) for d, c, v, t, at in rows],
        "bar_date timestamp_ntz, bar_open double, bar_high double, bar_low double, bar_close double, "
        "bar_volume bigint, ticker string, ingestion_time timestamp_ntz",
    )
    returns = cleaning.silver_returns(bronze)
    assert "bar_volume" not in returns._jdf.queryExecution().optimizedPlan().toString().partition("LogicalRDD")[0]
    got = [tuple(r) for r in returns.orderBy("date").collect()]
    assert got == [("A", BASE, None), ("A", day, pytest.approx(0.2)), ("A", dt.datetime(2024, 1, 3), 0.0)]
    assert got == [tuple(r) for r in cleaning.silver_prices(bronze).orderBy("date").select("ticker", "date", "daily_return").collect()]
