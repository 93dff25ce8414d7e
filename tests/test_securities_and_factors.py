"""The security master keeps its ids, and risk factors match a full decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse import jobs
from bourse.operators import risk_factors
from bourse.sources.landed import read_landed
from tests.compare import duckdb_rows

MASTER = """
WITH s AS (
    SELECT ticker, bar_date::DATE AS d, false AS st, false AS w FROM price_bars
    UNION ALL SELECT ticker, NULL, false, false FROM company_profiles
    UNION ALL SELECT ticker, NULL, true, false FROM statement_lines
    UNION ALL SELECT ticker, NULL, false, true FROM watchlist
)
SELECT upper(trim(ticker)) AS t, list_sort(list(DISTINCT ticker)), min(d), max(d), bool_or(st), bool_or(w)
FROM s WHERE upper(trim(ticker)) <> '' GROUP BY ALL
"""


def test_master_holds_every_spelling_once(spark, landing):
    found = jobs.security_master(spark, landing).collect()
    assert len({r.security_id for r in found}) == len(found)
    _, expected = duckdb_rows(landing, MASTER)
    rows = {r.ticker: (r.spellings, r.first_day, r.last_day, r.has_statements, r.on_watchlist) for r in found}
    assert rows == {t: tuple(rest) for t, *rest in expected}


def test_master_takes_the_newest_known_description(spark, landing):
    found = {r.ticker: (r.company_name, r.sector, r.currency) for r in jobs.security_master(spark, landing).collect()}
    newest = {}
    for r in sorted(jobs.ingest_company_profiles(spark, landing).collect(), key=lambda r: r.ingestion_time):
        for i, value in enumerate((r.company_name, r.sector, r.currency)):
            if r.ticker and r.ticker.strip() and value is not None:
                key, at = (r.ticker.strip(" ").upper(), i), newest.get((r.ticker.strip(" ").upper(), i))
                if at is None or r.ingestion_time > at[0] or value < at[1]:
                    newest[key] = (r.ingestion_time, value)
    for ticker, values in found.items():
        assert values == tuple(newest.get((ticker, i), (None, None))[1] for i in range(3))


def test_ids_last_while_securities_are_added(spark, small_landing, scratch):
    for name in ("price_bars", "company_profiles", "statement_lines", "watchlist"):
        read_landed(spark, small_landing, name).where("ticker > 'M'").write.parquet(f"{scratch}/landing/{name}.parquet")
    first = {r.ticker: r.security_id for r in jobs.security_master(spark, f"{scratch}/landing", f"{scratch}/store").collect()}
    second = {r.ticker: r.security_id for r in jobs.security_master(spark, small_landing, f"{scratch}/store").collect()}
    assert 0 < len(first) < len(second) == len(set(second.values()))
    assert all(second[t] == i for t, i in first.items())


def test_factors_explain_as_much_as_a_full_decomposition(spark, landing, scratch):
    silver = jobs.silver_prices(spark, landing)
    found = risk_factors.risk_factors(silver, scratch).toPandas()
    table = silver.select("ticker", F.to_date("date").alias("day"), "daily_return").toPandas().pivot(index="day", columns="ticker", values="daily_return")
    table = table.loc[:, (table.count() >= 30) & (table.max() > table.min())].astype(float)
    scores = ((table - table.mean()) / table.std()).fillna(0.0)
    best = np.linalg.svd(scores.to_numpy(), compute_uv=False) ** 2 / (scores.to_numpy() ** 2).sum()
    exposures = found.pivot(index="ticker", columns="factor", values="exposure").loc[scores.columns].to_numpy()
    assert exposures.T @ exposures == pytest.approx(np.eye(5), abs=1e-6)
    explained = found.groupby("factor")["explained"].first().to_numpy()
    assert explained == pytest.approx(((scores.to_numpy() @ exposures) ** 2).sum(axis=0) / (scores.to_numpy() ** 2).sum())
    assert (np.diff(explained) <= 0).all() and explained.sum() >= 0.99 * best[:5].sum()


def test_few_or_flat_tickers(spark, scratch):
    rows = [("A", d, 0.01 * (d % 3)) for d in range(40)] + [("B", d, 0.02) for d in range(40)] + [("C", d, 0.01 * d) for d in range(5)]
    silver = spark.createDataFrame(rows, "ticker string, d int, daily_return double")
    silver = silver.withColumn("date", F.date_add(F.lit("2025-01-01").cast("date"), F.col("d")).cast("timestamp_ntz"))
    (only,) = risk_factors.risk_factors(silver, f"{scratch}/one").collect()
    assert only.ticker == "A" and abs(only.exposure) == pytest.approx(1) and only.explained == pytest.approx(1)
    assert risk_factors.risk_factors(silver.where("ticker <> 'A'"), f"{scratch}/none").count() == 0
