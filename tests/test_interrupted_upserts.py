"""A table of buckets after an upsert that was stopped before it was published."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.functions import payloads
from bourse.operators import dashboard
from bourse.sources import storage

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])


def largest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.mark.parametrize("step", ["list_names", "publish_text"])
def test_stopped_upsert_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    table = storage.BucketedTable(spark, f"{scratch}/table", ["key"], SCHEMA, buckets=4)
    assert table.read().count() == 0
    table.upsert(spark.range(50).selectExpr("id key", "id value"), largest)
    before = sorted(map(tuple, table.read().collect()))
    batch = spark.range(40, 60).selectExpr("id key", "id * 2 value")

    def stop(*args):
        if step == "publish_text" or "version=" in args[1]:
            raise KeyboardInterrupt
        return real(*args)

    real = getattr(storage, step)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(storage, step, stop)
        table.upsert(batch, largest)
    assert sorted(map(tuple, table.read().collect())) == before
    table.upsert(batch, largest)
    expected = {k: k for k in range(40)} | {k: 2 * k for k in range(40, 60)}
    assert dict(map(tuple, table.read().collect())) == expected


def test_volumes_add_up_past_64_bits(spark):
    rows = [(1.0, 2**62, 1.0, 0.1)] * 4
    view = spark.createDataFrame(rows, "close_price double, volume long, rolling_volatility double, daily_return double")
    assert dashboard.kpis(view).first()["total_volume_m"] == pytest.approx(2**64 / 1e6)


def test_text_behind_a_json_object_makes_it_invalid(spark):
    # Bodies made up for the test.
    bodies = ['{"sector":"A"}', '{"sector":"A"} junk', '{"sector":"A"},{"sector":"B"}', '{"sector":"A"', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    parsed = rows.withColumn("v", payloads.parse("body")).select("i", payloads.text_field("v", "sector").alias("sector"))
    assert [r["sector"] for r in parsed.orderBy("i").collect()] == ["A", None, None, None, None, None]
