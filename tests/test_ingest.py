"""Hand-made cases for profile and indicator payloads and bar validation."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from bourse.operators import ingest
from bourse.sources import schemas

T0 = dt.datetime(2024, 5, 1, 9, 30)


def profiles(spark, bodies):
    return spark.createDataFrame([("X", b, T0) for b in bodies], schemas.COMPANY_PROFILES)


def test_text_behind_a_profile_makes_it_invalid(spark):
    # Made-up profile payloads for the test.
    body = '{"sector": "A"}'
    behind = ["", " \n", "] junk", "],[1", '], "a": [1', ', "end": 1} junk', ",null", ",", "}", "{", "1"]
    rows = ingest.load_fundamentals(profiles(spark, [body + b for b in behind])).collect()
    assert [r.sector for r in rows] == ["A", "A"] + [None] * (len(behind) - 2)


def test_profile_fields_take_only_matching_json_types(spark):
    # Made-up profile payloads for the test.
    body = (
        '{"longName": "Caf\\u00e9 plc", "marketCap": "123", "enterpriseValue": 456, '
        '"trailingPE": "Infinity", "forwardPE": 12.5, "dividendYield": 0, "sector": {"a": 1}}'
    )
    row = ingest.load_fundamentals(profiles(spark, [body])).first()
    assert row.company_name == "Café plc"
    assert row.market_cap is None and row.enterprise_value == 456
    assert row.pe_ratio is None and row.forward_pe == 12.5 and row.dividend_yield == 0.0
    assert row.sector is None and row.industry is None
    assert row.ingestion_time == T0


def test_invalid_profiles_keep_their_rows(spark):
    out = ingest.load_fundamentals(profiles(spark, ["{}", '{"longName": "Tru', "[1, 2]"])).collect()
    assert len(out) == 3
    assert all(r.company_name is None and r.market_cap is None for r in out)


def test_profile_audit_reasons(spark):
    rows = [(None, '{"sector": "Energy"}', T0), (" ", "{}", T0), ("X", '{"longName": "Tru', T0), ("Y", '{"sector": null}', T0)]
    df = spark.createDataFrame(rows, schemas.COMPANY_PROFILES)
    got = sorted((str(r.ticker), r.reason) for r in ingest.profile_audit(df).collect())
    assert got == [
        (" ", "empty_body"),
        (" ", "missing_ticker"),
        ("None", "missing_ticker"),
        ("X", "invalid_body"),
        ("Y", "empty_body"),
    ]


PAGE = '[{"page": 1}, [{"date": "2024", "value": null}, {"date": "2023", "value": 1.5}, {"date": "2022", "value": 0}]]'


def series(spark):
    return spark.createDataFrame(
        [("GDP_GROWTH", "NY.GDP.MKTP.KD.ZG", "%"), ("OTHER", "X.Y", "%")], schemas.SERIES_CODES
    )


def test_indicator_page_drops_null_values(spark):
    pages = spark.createDataFrame([("GBR", "NY.GDP.MKTP.KD.ZG", 1, PAGE, T0)], schemas.INDICATOR_PAGES)
    out = sorted((r.year, r.value) for r in ingest.load_indicators(pages, series(spark)).collect())
    assert out == [(2022, 0.0), (2023, 1.5)]


def test_page_without_records_fails_the_load(spark):
    pages = spark.createDataFrame(
        [("GBR", "NY.GDP.MKTP.KD.ZG", 1, '[{"message": []}]', T0)], schemas.INDICATOR_PAGES
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.load_indicators(pages, series(spark)).collect()


def test_unselected_page_without_records_is_ignored(spark):
    pages = spark.createDataFrame([("GBR", "X.Y", 1, '[{"message": []}]', T0)], schemas.INDICATOR_PAGES)
    assert ingest.load_indicators(pages, series(spark)).count() == 0
    assert ingest.indicator_records(pages).count() == 0


def test_bar_validation_reasons(spark):
    day = dt.datetime(2024, 1, 2)
    rows = [
        (day, 1.0, 2.0, 1.0, 1.5, 1.4, 10, "GOOD", T0),
        (day.replace(hour=5), -1.0, 0.5, 1.0, float("nan"), None, None, " bad", T0),
        (day, None, None, None, None, None, 1, None, T0),
    ]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    got = {r.ticker: r.reasons for r in ingest.validate_bars(df).collect()}
    assert got["GOOD"] == []
    assert got[" bad"] == [
        "date_not_midnight", "high_below_low", "missing_close", "missing_volume", "nonpositive_price", "untidy_ticker",
    ]
    assert got[None] == ["missing_close", "missing_ticker"]


def test_universe_uses_earliest_start_or_none(spark):
    bars = spark.createDataFrame(
        [(dt.datetime(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, 1, t, T0) for d in (1, 5, 9) for t in ("A", "B", "a")]
        + [(dt.datetime(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 1, "A", T0)],
        schemas.PRICE_BARS,
    )
    wl = spark.createDataFrame(
        [
            ("A", "core", dt.date(2024, 1, 5), T0),
            ("A", "core", dt.date(2024, 1, 9), T0),
            ("B", "core", None, T0),
            ("B", "core", dt.date(2024, 1, 9), T0),
            ("A", "other", None, T0),
        ],
        schemas.WATCHLIST,
    )
    got = sorted((r.ticker, r.bar_date.day) for r in ingest.select_universe(bars, wl, "core").collect())
    assert got == [("A", 5), ("A", 9), ("A", 9), ("B", 1), ("B", 5), ("B", 9)]
