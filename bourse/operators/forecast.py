"""Volatility forecasts learned from price history."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.dashboard import VOLATILITY_WINDOW
from bourse.sources.storage import write_checkpointed

# What a forecast is made from: the current volatility, its mean so far, and the size of recent returns.
FEATURES = ["rolling_volatility", "usual_volatility", "recent_move"]
RECENT_ROWS = 10


def volatility_forecast(prices: DataFrame, cut: str, staging_path: str, ahead: int = VOLATILITY_WINDOW) -> DataFrame:
    """Forecast each row's rolling volatility ``ahead`` rows later, for rows dated on or after ``cut``.

    A linear model learns from rows whose outcome is dated before ``cut``; its
    inputs are the ticker's own rows up to the forecast's row.  Without any
    such rows the ticker's mean volatility so far is the forecast.
    ``staging_path`` receives the inputs, which the model reads several times.
    """
    series = Window.partitionBy("ticker").orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = series.rowsBetween(1 - RECENT_ROWS, Window.currentRow)
    rows = prices.select(
        "ticker",
        "date",
        "rolling_volatility",
        F.avg("rolling_volatility").over(so_far).alias("usual_volatility"),
        F.avg(F.abs("daily_return") * 100).over(recent).alias("recent_move"),
        F.lead("rolling_volatility", ahead).over(series).alias("target"),
        F.lead("date", ahead).over(series).alias("target_date"),
    ).where(F.col("rolling_volatility").isNotNull())
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(write_checkpointed(rows, staging_path))
    start = F.lit(cut).cast("timestamp_ntz")
    known = rows.where(F.col("target").isNotNull() & (F.col("target_date") < start))
    wanted = rows.where(F.col("date") >= start)
    if known.isEmpty():
        forecasts = wanted.withColumn("forecast", F.col("usual_volatility"))
    else:
        model = LinearRegression(featuresCol="features", labelCol="target", predictionCol="forecast", solver="normal")
        forecasts = model.fit(known).transform(wanted)
    return forecasts.select(
        "ticker", "date", "rolling_volatility", F.greatest("forecast", F.lit(0.0)).alias("forecast")
    )
