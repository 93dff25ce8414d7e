"""Results do not depend on input order or partitioning, and returns compound consistently."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bourse.operators import cleaning, ingest, insights
from bourse.sources import schemas
from bourse.sources.landed import read_landed


def rows_of(df):
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    return sorted((tuple(r) for r in df.collect()), key=key)


def same_rows(a, b):
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-12, abs=1e-15) or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v


@pytest.fixture(scope="module")
def bars_two_ways(spark, small_landing):
    bars = ingest.bronze_prices(read_landed(spark, small_landing, "price_bars"))
    shuffled = bars.orderBy(F.rand(11)).repartition(13)
    return bars.coalesce(1), shuffled


def test_silver_ignores_input_order_and_partitions(bars_two_ways):
    one, many = bars_two_ways
    same_rows(cleaning.silver_prices(one), cleaning.silver_prices(many))


def test_all_loads_ignore_input_order_and_partitions(bars_two_ways, scratch):
    one, many = bars_two_ways
    same_rows(
        cleaning.silver_prices_all_loads(one, scratch + "/one"),
        cleaning.silver_prices_all_loads(many, scratch + "/many"),
    )


def test_copy_winner_ignores_input_order(spark):
    # Made-up copies of one bar: two loads, restated close, a NaN and a NULL close in the newest load.
    load1, load2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    day = dt.datetime(2024, 1, 5)
    rows = [
        (day, 1.0, 1.0, 1.0, 10.0, 10.0, 5, "A", load1),
        (day, 1.0, 1.0, 1.0, 11.0, 11.0, 5, "A", load2),
        (day, 1.0, 1.0, 1.0, float("nan"), None, 9, "A", load2),
        (day, 1.0, 1.0, 1.0, None, None, 9, "A", load2),
    ]
    winners = set()
    for perm in (rows, rows[::-1], rows[1:] + rows[:1], rows[2:] + rows[:2]):
        out = cleaning.latest_copies(spark.createDataFrame(perm, schemas.PRICE_BARS)).collect()
        assert len(out) == 1
        winners.add((out[0].close_price, out[0].volume, out[0].ingestion_time))
    assert winners == {(11.0, 5, load2)}


def test_compounded_yearly_returns_equal_last_over_first(spark):
    closes = [100.0 * (1.001 ** i) * (1 + 0.01 * math.sin(i)) for i in range(400)]
    start = dt.datetime(2023, 12, 1)
    data = [
        (start + dt.timedelta(days=i), c, c, c, c, c, 1, "A", dt.datetime(2025, 1, 1)) for i, c in enumerate(closes)
    ]
    silver = cleaning.silver_prices(spark.createDataFrame(data, schemas.PRICE_BARS))
    yearly = insights.yearly_ticker_stats(silver.withColumn("rolling_volatility", F.lit(None).cast("double")))
    product = 1.0
    for r in yearly.collect():
        product *= 1 + r.yearly_return
    assert product == pytest.approx(closes[-1] / closes[0], rel=1e-9)
    monthly = insights.monthly_returns(silver).collect()
    product = 1.0
    for r in monthly:
        product *= 1 + r.month_return
    assert product == pytest.approx(closes[-1] / closes[0], rel=1e-9)
    total = insights.total_returns(silver).first().total_return
    assert total == pytest.approx(closes[-1] / closes[0] - 1, rel=1e-9)
