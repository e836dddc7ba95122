"""Equilibrium fares against a plain solver that follows every carrier's best reply."""

import math

import numpy as np

from skyfare import jobs
from skyfare.plans.merger import equilibrium, inverse_margin, merger_price_simulation, merger_welfare


def plain_fares(products, a, merged):
    """Fares of ``(carrier, fare, share)`` products after a merger, by damped best replies."""
    owner = [("+" if c in merged else c) for c, _, _ in products]
    outside = 1 - sum(s for _, _, s in products)
    constant = [math.log(s / outside) - a * p for _, p, s in products]
    total = lambda k, who, shares: sum(s for o, s in zip(who, shares) if o == who[k])
    carriers = [c for c, _, _ in products]
    cost = [p + 1 / (a * (1 - total(k, carriers, [s for _, _, s in products]))) for k, (_, p, _) in enumerate(products)]
    fares = [p for _, p, _ in products]
    for _ in range(200_000):
        weights = [math.exp(d + a * p) for d, p in zip(constant, fares)]
        shares = [w / (1 + sum(weights)) for w in weights]
        new = [c - 1 / (a * (1 - total(k, owner, shares))) for k, c in enumerate(cost)]
        if max(abs(x - y) for x, y in zip(new, fares)) < 1e-12:
            break
        fares = [p + 0.3 * (x - p) for x, p in zip(new, fares)]
    return cost, fares, shares


def test_simulation_equals_the_plain_solver(spark):
    rng = np.random.default_rng(8)
    carriers, rows, sizes = ["UA", "AA", "DL", "WN"], [], []
    for m in range(60):
        chosen = carriers if m % 5 == 0 else ["UA", "AA"] if m % 5 == 1 else [*rng.choice(carriers, 3, replace=False)]
        part = rng.dirichlet(np.ones(2 * len(chosen) + 1)) if m % 2 else np.full(2 * len(chosen) + 1, 1e-5)
        rows += [(2020, 1, f"m{m}", str(c), n, float(part[2 * k + n] * 1000), float(rng.uniform(20, 900))) for k, c in enumerate(chosen) for n in (0, 1)]
        sizes.append((f"m{m}", 2020, 1000.0 if m != 7 else None))
    rows.append((2020, 1, "full", "UA", 0, 2000.0, 100.0))
    sizes.append(("full", 2020, 1000.0))
    products = spark.createDataFrame(rows, "year smallint, quarter tinyint, market_id string, op_carrier string, n_connections tinyint, "
                                           "passengers double, wtd_median_fare double")
    found = merger_price_simulation(products, spark.createDataFrame(sizes, "market_id string, year smallint, market_size double"))
    got = {(r["market_id"], r["op_carrier"], r["n_connections"]): r for r in found.collect()}
    markets = {m for m, _, size in sizes if size and {"UA", "AA"} <= {r[3] for r in rows if r[2] == m}}
    assert {k[0] for k in got} == markets and len(markets) > 20
    for market in markets:
        mine = [r for r in rows if r[2] == market]
        cost, fares, shares = plain_fares([(r[3], r[6], r[5] / 1000) for r in mine], -0.01, {"UA", "AA"})
        for r, c, p, s in zip(mine, cost, fares, shares):
            row = got[market, r[3], r[4]]
            assert abs(row["cost"] - c) < 1e-9 * max(1, abs(c)) and abs(row["fare_post"] - p) < 1e-8 and abs(row["share_post"] - s) < 1e-10


def test_one_solution_for_extreme_weights():
    weight = np.array([-700.0, -30, -1, 0, 1, 2, 3, 50, 5000])
    x = inverse_margin(weight)
    assert np.allclose(np.log1p(-1 / x[2:]) + x[2:], weight[2:], rtol=1e-13, atol=1e-13)
    assert (x >= 1).all() and np.isfinite(x).all()
    x, total = equilibrium(np.array([-40.0, 3.0, 900.0]), np.array([0, 0, 1]))
    assert np.allclose(np.exp(-total) + np.bincount([0, 0, 1], 1 - 1 / x), 1)


def test_merged_carriers_raise_fares(spark, sf001):
    rows = jobs.merger_price_simulation(spark, sf001).collect()
    assert rows and all(r["fare_post"] >= r["fare"] - 1e-7 for r in rows)
    assert all(r["fare_post"] > r["fare"] for r in rows if r["op_carrier"] in ("UA", "AA") and r["share"] > 1e-6)


def test_welfare_adds_up(spark):
    # One made-up market: the travellers' loss is the area under demand while fares rise in small steps.
    rows = [(2020, 1, "m", c, 0, s, p) for c, s, p in (("UA", 300.0, 200.0), ("AA", 100.0, 250.0), ("DL", 200.0, 300.0))]
    products = spark.createDataFrame(rows, "year smallint, quarter tinyint, market_id string, op_carrier string, n_connections tinyint, "
                                           "passengers double, wtd_median_fare double")
    sizes = spark.createDataFrame([("m", 2020, 1000.0)], "market_id string, year smallint, market_size double")
    simulated = merger_price_simulation(products, sizes)
    r, = merger_welfare(simulated, sizes).collect()
    cost, fares, shares = plain_fares([(c, p, s / 1000) for _, _, _, c, _, s, p in rows], -0.01, {"UA", "AA"})
    before = np.array([p for *_, p in rows])
    constant = np.log(np.array([0.3, 0.1, 0.2]) / 0.4) + 0.01 * before
    steps = np.linspace(0, 1, 20_001)[:, None] * (np.array(fares) - before) + before
    weight = np.exp(constant - 0.01 * steps)
    demand = 1000 * weight / (1 + weight.sum(axis=1, keepdims=True))
    loss = ((demand[1:] + demand[:-1]) / 2 * np.diff(steps, axis=0)).sum()
    profit = 1000 * (np.array(shares) * (np.array(fares) - cost) - np.array([0.3, 0.1, 0.2]) * (before - cost))
    assert abs(r["consumer_loss"] - loss) < 1e-3 and loss > 0
    assert np.allclose([r["merged_profit_change"], r["rival_profit_change"]], [profit[:2].sum(), profit[2]])
