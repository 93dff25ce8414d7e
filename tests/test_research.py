"""Point-in-time company data and the studies on it, over small tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators import research
from bourse.sources import schemas


def day(text):
    return dt.datetime.fromisoformat(text)


def table(spark, schema, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def silver(spark, *rows):
    fields = ["ticker", "date", "close_price", "daily_return"]
    return table(spark, schemas.SILVER_PRICES, *[dict(zip(fields, (t, day(d), *rest))) for t, d, *rest in rows])


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_missing_days_skip_days_without_trading(spark, scratch):
    def bar(ticker, date, close=1.0):
        return {"ticker": ticker, "bar_date": day(date), "bar_close": close, "ingestion_time": day("2026-01-01")}

    bars = table(
        spark,
        schemas.PRICE_BARS,
        *[bar("AAA", f"2025-01-{d:02d}") for d in (2, 3, 6, 7, 8, 9)],
        bar("bbb ", "2025-01-02"),
        bar("BBB", "2025-01-03", float("nan")),
        bar("BBB", "2025-01-06", None),
        bar("BBB", "2025-01-07"),
        bar("BBB", "2025-01-07"),
        bar("BBB", "2025-01-09"),
        bar("  ", "2025-01-05"),
        bar(None, "2025-01-05"),
    )
    gaps = research.missing_day_ranges(bars, scratch + "/calendar")
    jan = lambda d: dt.date(2025, 1, d)
    assert result(gaps) == [("BBB", jan(3), jan(6), 2), ("BBB", jan(8), jan(8), 1)]
    assert research.missing_day_ranges(bars.limit(0), scratch + "/none").count() == 0


def company(ticker, at, sector=None, name="N"):
    return {"ticker": ticker, "ingestion_time": day(at), "sector": sector, "company_name": name}


def test_company_versions(spark):
    rows = table(
        spark,
        schemas.FUNDAMENTALS,
        company("A", "2025-01-01", "Energy"),
        company("A", "2025-01-02"),  # not reported: still Energy
        company("A", "2025-01-03", "Tech"),
        company("A", "2025-01-03", "Utilities"),  # same time: the smaller text counts
        company("A", "2025-01-04", "Energy"),
        company("B", "2025-01-01", None, None),
    )
    got = research.company_history(rows).select("ticker", "version", "sector", "valid_from", "valid_to", "fetches")
    assert result(got) == [
        ("A", 1, "Energy", day("2025-01-01"), day("2025-01-03"), 2),
        ("A", 2, "Tech", day("2025-01-03"), day("2025-01-04"), 1),
        ("A", 3, "Energy", day("2025-01-04"), None, 1),
        ("B", 1, None, day("2025-01-01"), None, 1),
    ]


def line(ticker, metric, value, end="2024-12-31", at="2025-02-01", kind="annual"):
    return {
        "ticker": ticker, "metric": metric, "value": value, "period_type": kind,
        "period_end": dt.date.fromisoformat(end), "fetched_at": day(at), "currency": "GBP",
    }


def test_ratios_and_sector_medians(spark):
    lines = table(
        spark,
        schemas.STATEMENT_LINES,
        line("A", "Net Income", 10.0),
        line("A", "net  income ", 20.0, at="2025-03-01"),  # restated later, spelled otherwise
        line("A", "Total Revenue", 100.0),
        line("A", "Stockholders Equity", 0.0),
        line("B", "Net Income", 40.0),
        line("B", "Total Revenue", 100.0),
        line("B", "Total Revenue", float("nan"), at="2025-04-01"),
        line("B", "Total Revenue", 1.0, kind="quarterly"),
        line("C", "Total Debt", 5.0),
        line("C", "Stockholders Equity", 2.0),
    )
    companies = table(spark, schemas.FUNDAMENTALS, *[company(t, "2025-01-01", "Energy") for t in "AB"])
    got = research.financial_ratios(lines, research.company_history(companies))
    end = dt.date(2024, 12, 31)
    a, b, c = result(got)
    assert a == ("A", end, "Energy", 0.2, None, None, pytest.approx(0.3))
    assert b == ("B", end, "Energy", 0.4, None, None, pytest.approx(0.3))
    assert c == ("C", end, None, None, None, 2.5, None)


def test_panel_never_looks_ahead(spark):
    prices = silver(spark, ("A", "2025-01-01", 1.0, None), ("A", "2025-02-01", 2.0, 1.0), ("A", "2025-03-01", 3.0, 0.5), ("Z", "2025-01-01", 9.0, None))
    companies = table(spark, schemas.FUNDAMENTALS, company("A", "2025-02-01", "Energy"), company("A", "2025-02-15", "Tech"))
    lines = table(
        spark,
        schemas.STATEMENT_LINES,
        line("A", "Total Revenue", 100.0, "2024-12-31", "2025-02-01"),
        line("A", "Total Revenue", 70.0, "2023-12-31", "2025-02-20"),  # an older year, fetched later
        line("A", "DilutedEPS", 1.5, "2024-12-31", "2025-02-20"),
    )
    got = research.research_panel(prices, research.company_history(companies), lines)
    assert result(got) == [
        ("A", day("2025-01-01"), 1.0, None, None, None, None, None),
        ("A", day("2025-02-01"), 2.0, 1.0, "Energy", 100.0, None, None),
        ("A", day("2025-03-01"), 3.0, 0.5, "Tech", 100.0, None, 1.5),
        ("Z", day("2025-01-01"), 9.0, None, None, None, None, None),
    ]


def test_watchlist_tail(spark):
    start = dt.datetime(2025, 1, 1)
    returns = [(i - 20) / 100 for i in range(41)]  # -0.20 to 0.20: a tail of three days
    prices = silver(
        spark,
        *[("A", (start + dt.timedelta(days=i)).isoformat(), 1.0, r) for i, r in enumerate(returns)],
        ("B", "2025-01-01", 1.0, 0.10),
        ("B", "2025-01-02", 1.0, None),
    )
    members = spark.createDataFrame(
        [("one", "A", None), ("late", "B", dt.date(2025, 1, 2)), ("single", "B", dt.date(2025, 1, 1))],
        "list_name string, ticker string, start_date date",
    )
    single, one = sorted((tuple(r) for r in research.watchlist_risk(members, prices).collect()), key=lambda r: r[1])
    assert single == ("single", 1, 0.1, None, -0.1, -0.1)
    assert one[:2] == ("one", 41)
    assert one[4:] == (pytest.approx(0.18), pytest.approx(0.19))


def test_momentum_holds_past_winners(spark, scratch):
    def closes(ticker, *values):
        return [(ticker, f"2025-{m:02d}-15", v, None) for m, v in enumerate(values, 1) if v]

    prices = silver(spark, *closes("A", 1.0, 2.0, 3.0, 6.0), *closes("B", 1.0, 1.0, 4.0, None), *closes("C", 1.0, 1.0, 1.0, 2.0))
    got = research.momentum_backtest(prices, scratch, k=1, lookback=1).orderBy("month").collect()
    # March holds A (doubled in February, then +50 %), April B (which stops trading: 0).
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 1), 1, 0.5, 1.0, 1.5), (dt.date(2025, 4, 1), 1, 0.0, 1.0, 1.5)]


def test_volatility_forecast_beats_persistence(spark, landing):
    cut = "2026-07-01"
    forecasts = jobs.volatility_forecast(spark, landing, cut).collect()
    series = {}
    for r in jobs.rolling_volatility(spark, landing).orderBy("ticker", "date").collect():
        series.setdefault(r.ticker, []).append(r)
    target = {(t, a.date): b.rolling_volatility for t, rows in series.items() for a, b in zip(rows, rows[30:])}
    known = [(r, target.get((r.ticker, r.date))) for r in forecasts]
    known = [(r, t) for r, t in known if t is not None]
    assert len(known) >= 1000
    assert all(0 <= r.forecast < float("inf") for r in forecasts)
    missed = sum(abs(r.forecast - t) for r, t in known)
    unchanged = sum(abs(r.rolling_volatility - t) for r, t in known)
    print("error against persistence", missed / unchanged)
    assert missed <= 0.9 * unchanged


def test_forecast_ignores_later_bars(spark, small_landing, scratch):
    from bourse.operators import forecast

    prices = jobs._volatility(spark, small_landing)
    until = dt.datetime(2026, 9, 1)
    cut = "2026-07-01"
    whole = forecast.volatility_forecast(prices, cut, scratch + "/a").where(F.col("date") < until)
    early = forecast.volatility_forecast(prices.where(F.col("date") < until), cut, scratch + "/b")
    for a, b in zip(result(whole), result(early), strict=True):
        assert a[:2] == b[:2] and a[3] == pytest.approx(b[3])
