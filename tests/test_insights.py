"""Queries without reference SQL, checked against brute-force computations."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from bourse import jobs
from tests.compare import duckdb_rows
from bourse import reference_sql
from bourse.operators import insights


def silver_frame(landing):
    cols, rows = duckdb_rows(landing, reference_sql.SILVER_PRICES)
    return pd.DataFrame(rows, columns=cols)


def test_return_quantiles_rank_error_within_one_percent(spark, landing):
    pdf = silver_frame(landing)
    got = {r.ticker: r for r in jobs.approx_return_quantiles(spark, landing).collect()}
    groups = {t: np.sort(g.dropna().to_numpy()) for t, g in pdf.groupby("ticker")["daily_return"]}
    groups = {t: x for t, x in groups.items() if len(x) >= 1}
    assert set(got) == set(groups)
    for t, x in groups.items():
        n = len(x)
        r = got[t]
        assert r.n_returns == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in set(x[lo - 1 : hi]), (t, q)


def test_portfolio_weights_are_normalised(spark, landing):
    out = jobs.portfolio_optimizer(spark, landing).toPandas()
    assert len(out) > 0
    assert abs(out["risk_parity_weight"].sum() - 1) < 1e-9
    assert (out["risk_parity_weight"] > 0).all()
    mv = out["mean_variance_weight"]
    assert (mv >= 0).all()
    assert abs(mv.sum() - 1) < 1e-9 or mv.sum() == 0
    # Risk parity: weight times volatility is the same for every ticker.
    risk = out["risk_parity_weight"] * out["annual_volatility"]
    assert np.allclose(risk, risk.iloc[0])


def weights_of(spark, scratch, returns):
    """Portfolio rows by ticker, from a table of daily returns per ticker."""
    rows = [(t, dt.datetime(2025, 1, 1) + dt.timedelta(days=i), r) for t, rs in returns for i, r in enumerate(rs)]
    silver = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, daily_return double")
    out = insights.portfolio_weights(silver, scratch).collect()
    assert len({r.ticker for r in out}) == len(out)
    return {r.ticker: r for r in out}


def test_portfolio_has_one_weight_per_ticker(spark, scratch):
    # Standard deviations 0.01 and 0.02, so inverse risk gives two thirds and one third.
    returns = [("A", [0.01, 0.02, 0.03]), ("B", [0.0, 0.02, 0.04]), (None, [0.5]), ("C", [None]), ("D", [0.1, 0.1])]
    found = weights_of(spark, scratch, returns)
    assert {t: round(r["risk_parity_weight"], 9) for t, r in found.items()} == {"A": 0.666666667, "B": 0.333333333}


def test_tickers_that_move_together_share_their_weight(spark, scratch):
    dice = np.random.default_rng(5)
    common, noise = dice.normal(0, 0.01, 500), dice.normal(0, 0.01, (4, 500))
    pair = [("A", common + 0.1 * noise[0]), ("B", common + 0.1 * noise[1])]
    found = weights_of(spark, scratch, [(t, r.tolist()) for t, r in [*pair, ("C", noise[2]), ("D", noise[3])]])
    weight = {t: r["minimum_variance_weight"] for t, r in found.items()}
    assert max(weight["A"], weight["B"]) < min(weight["C"], weight["D"])
    assert sum(weight.values()) == pytest.approx(1)


def test_weights_match_a_search_of_all_holdings(spark, scratch):
    """For each set of tickers held, the weights follow from a linear system; one set fits all conditions."""
    dice = np.random.default_rng(8)
    market = dice.normal(0.001, 0.01, 60)
    betas = [-0.5, 0.2, 0.8, 1.1, 1.9, 2.5]
    returns = {f"T{i}": b * market + dice.normal(0.0005 * (i - 2), 0.004 + 0.001 * i, 60) for i, b in enumerate(betas)}
    found = weights_of(spark, scratch, [(t, r.tolist()) for t, r in returns.items()])
    table = np.array(list(returns.values()))
    factor = table.mean(axis=0)
    beta = np.array([np.cov(r, factor)[0, 1] for r in table]) / factor.var(ddof=1)
    own = table.var(axis=1, ddof=1) - beta**2 * factor.var(ddof=1)
    covariance = np.diag(own) + factor.var(ddof=1) * np.outer(beta, beta)
    for name, wanted in {"minimum_variance_weight": np.ones(6), "mean_variance_weight": table.mean(axis=1)}.items():
        fits = []
        for held in (np.array(h, dtype=bool) for h in itertools.product([0, 1], repeat=6) if any(h)):
            weights = np.zeros(6)
            weights[held] = np.linalg.solve(covariance[np.ix_(held, held)], wanted[held])
            if (weights[held] > 0).all() and (covariance @ weights >= wanted - 1e-12).all():
                fits.append(weights / weights.sum())
        assert len(fits) == 1 and 0 < (fits[0] == 0).sum() < 6
        assert [found[t][name] for t in returns] == pytest.approx(fits[0].tolist(), abs=1e-9)
