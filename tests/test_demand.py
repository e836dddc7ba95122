"""Demand fits from sums of products against direct solutions over the rows."""

import numpy as np
import pytest

from skyfare import jobs
from skyfare.plans import demand


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return jobs.demand_rows(spark, sf001).cache()


def plain_design(rows):
    table = rows.toPandas().dropna(subset=[*demand.TERMS, *demand.INSTRUMENTS])
    x = np.column_stack([np.ones(len(table)), *(table[c].astype(float) for c in demand.TERMS)])
    z = np.column_stack([x[:, [0, 2, 3, 4]], *(table[c].astype(float) for c in demand.INSTRUMENTS)])
    return table, x, z


def two_stage(x, z, y):
    fitted = z @ np.linalg.lstsq(z, x, rcond=None)[0]
    b = np.linalg.lstsq(fitted, y, rcond=None)[0]
    left = y - x @ b
    return b, np.sum((z @ np.linalg.lstsq(z, left, rcond=None)[0]) ** 2)


def test_logit_fit_equals_direct_solutions(rows):
    table, x, z = plain_design(rows)
    y = np.log(table["share"]) - np.log(table["outside"])
    fit = demand.logit_demand_fit(rows).collect()
    got = lambda estimator: [r["coef"] for r in fit if r["estimator"] == estimator]
    assert fit[0]["n_obs"] == len(table) > 1000
    assert np.allclose(got("ols"), np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-6, atol=1e-10)
    assert np.allclose(got("2sls"), two_stage(x, z, y)[0], rtol=1e-5, atol=1e-9)
    assert demand.logit_demand_fit(rows.limit(0)).count() == 0


def test_utilities_reproduce_shares():
    rng = np.random.default_rng(3)
    market = np.repeat(np.arange(200), rng.integers(1, 9, 200))
    fare = rng.uniform(20, 1500, len(market))
    share = rng.uniform(0.001, 1, len(market))
    share *= (rng.choice([1e-5, 0.3, 0.999], 200) / np.bincount(market, share))[market]
    for sigma in (0, 0.002, 0.01):
        utility = demand.mean_utilities(share, fare, market, sigma)
        chosen = np.zeros(len(market))
        for v, w in zip(demand.TYPES, demand.WEIGHTS):
            weight = np.exp(utility + sigma * v * fare)
            chosen += w * weight / (1 + np.bincount(market, weight))[market]
        assert np.allclose(chosen, share, rtol=1e-9)
    outside = 1 - np.bincount(market, share)[market]
    assert np.allclose(demand.mean_utilities(share, fare, market, 0), np.log(share) - np.log(outside))


def test_consumers_that_differ(rows):
    found = demand.random_coefficient_demand(rows).collect()
    assert [r["step"] for r in found] == list(range(11)) and sum(r["best"] for r in found) == 1
    logit = [r["coef"] for r in demand.logit_demand_fit(rows).collect() if r["estimator"] == "2sls"]
    assert np.allclose([found[0][t] for t in ["constant", *demand.TERMS]], logit, rtol=1e-6)
    table, x, z = plain_design(rows)
    everything = rows.toPandas()
    market = np.unique(everything[demand.MARKET].astype(str).agg("-".join, axis=1), return_inverse=True)[1]
    order = np.argsort(market, kind="stable")
    utility = np.empty(len(everything))
    utility[order] = demand.mean_utilities(everything["share"].to_numpy()[order], everything[demand.FARE].to_numpy()[order], market[order], 0.004)
    b, objective = two_stage(x, z, utility[table.index])
    assert np.allclose([found[4][t] for t in ["constant", *demand.TERMS]], b, rtol=1e-4, atol=1e-8)
    assert found[4]["objective"] == pytest.approx(objective, rel=1e-4)
