"""Common risk factors of all tickers: the principal components of their daily returns.

The table of tickers by days is never built whole.  Each round projects every
ticker's returns on a few trial factors and adds up what comes back, so a task
holds one ticker and a few numbers per trading day, and only those numbers are
summed and returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.plans.joins import sized_broadcast
from bourse.sources.storage import write_checkpointed

#: Trial factors beside those asked for, and rounds that turn them towards the strongest ones.
SPARE_FACTORS = 15
ROUNDS = 8
SEED = 3


def ticker_scores(silver: DataFrame, min_days: int, staging_path: str) -> tuple[DataFrame, int]:
    """``(ticker, days, scores)``, one row per ticker with its standardised returns, and the number of trading days.

    Tickers with fewer than ``min_days`` returns, or with equal ones only, take no part.
    """
    cells = silver.where(F.col("daily_return").isNotNull()).select("ticker", F.to_date("date").alias("day"), "daily_return")
    # One row per trading day, whatever the number of tickers.
    days = cells.select("day").distinct().select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("number"))
    days = write_checkpointed(days, f"{staging_path}/days")
    r = F.col("daily_return")
    series = cells.join(sized_broadcast(days), "day").groupBy("ticker").agg(
        F.count(r).alias("n"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("spread"), F.min(r).alias("least"), F.max(r).alias("most"),
        F.sort_array(F.collect_list(F.struct("number", "daily_return"))).alias("cells"),
    )
    scores = series.where((F.col("n") >= min_days) & (F.col("least") < F.col("most")) & (F.col("spread") > 0)).select(
        "ticker",
        F.col("cells.number").alias("days"),
        F.transform("cells.daily_return", lambda x: (x - F.col("mean")) / F.col("spread")).alias("scores"),
    )
    return write_checkpointed(scores, f"{staging_path}/scores"), days.count()


def _returned(scores: DataFrame, trials: np.ndarray) -> np.ndarray:
    """For trial factors (a column of daily values each): the sum over tickers of returns times exposure."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(trials)
        for batch in batches:
            for days, values in zip(batch["days"], batch["scores"]):
                total[days] += np.outer(values, values @ trials[days])
        yield pd.DataFrame({"factor": range(total.shape[1]), "days": list(total.T)})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"factor": parts["factor"][:1], "days": [np.stack(parts["days"]).sum(axis=0)]})

    schema = "factor int, days array<double>"
    sums = scores.select("days", "scores").mapInPandas(project, schema).groupBy("factor").applyInPandas(add, schema)
    return np.array([r["days"] for r in sums.orderBy("factor").collect()]).T


def risk_factors(silver: DataFrame, staging_path: str, k: int = 5, min_days: int = 30) -> DataFrame:
    """``(factor, ticker, exposure, explained)``: the ``k`` strongest common factors of all tickers' returns.

    Exposures of a factor have squares that sum to 1 and are orthogonal to those
    of the others.  ``explained`` is the share of all standardised movement that
    the factor carries; factors are numbered from the largest down.
    """
    scores, n_days = ticker_scores(silver, min_days, staging_path)
    k = min(k, scores.count())
    if not k:
        return scores.select(F.lit(0).alias("factor"), "ticker", F.lit(0.0).alias("exposure"), F.lit(0.0).alias("explained"))
    trials = np.random.default_rng(SEED).normal(size=(n_days, min(k + SPARE_FACTORS, n_days)))
    for _ in range(ROUNDS):
        trials = np.linalg.qr(_returned(scores, np.linalg.qr(trials)[0]))[0]
    # The strongest combinations of the trial factors.
    strength, mix = np.linalg.eigh(trials.T @ _returned(scores, trials))
    order = np.argsort(-strength)[:k]
    factors = trials @ mix[:, order] / np.sqrt(np.maximum(strength[order], np.finfo(float).tiny))

    # Exposures are returns times factors; what they carry is what comes back from the factors themselves.
    carried = (_returned(scores, factors) ** 2).sum(axis=0)
    total = scores.agg(F.sum(F.aggregate("scores", F.lit(0.0), lambda a, x: a + x * x))).first()[0]

    def expose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exposures = np.array([values @ factors[days] for days, values in zip(batch["days"], batch["scores"])])
            yield pd.DataFrame(
                {
                    "factor": np.tile(np.arange(1, k + 1), len(batch)),
                    "ticker": np.repeat(batch["ticker"].to_numpy(dtype=object), k),
                    "exposure": exposures.ravel(),
                    "explained": np.tile(carried / total, len(batch)),
                }
            )

    return scores.mapInPandas(expose, "factor int, ticker string, exposure double, explained double")
