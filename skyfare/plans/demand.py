"""Discrete-choice demand for fare products, with alike or with differing consumers.

A product's share s of its market's potential travellers tells its mean utility
d. If all consumers weigh fares alike (logit), d = ln(s) - ln(s0), where s0 is
the outside good's share (Berry, 1994). If they differ, d is what makes the
average over consumer types give s; it is found per market, many markets at
once in Arrow batches.

Utility is then regressed on the fare and the product's traits. Fares answer to
demand, so instruments stand in for them (two-stage least squares). The
regression needs only sums of products of two columns: Spark adds them up over
all rows, and the driver solves for a handful of coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.plans.merger import MARKET, with_choice_shares

FARE = "wtd_median_fare"
#: What utility depends on besides a constant.
TERMS = [FARE, "n_connections", "mkt_distance", "weekly_freq"]
#: What moves fares but not tastes: fuel cost over the distance, and the rivals in the market.
INSTRUMENTS = ["fuel_cost_iv", "rival_products", "rival_miles"]
KEY = [*MARKET, "op_carrier", "n_connections"]

#: Consumer types and their weights: mean 0, variance 1.
TYPES = np.array([-np.sqrt(3), 0.0, np.sqrt(3)])
WEIGHTS = np.array([1, 4, 1]) / 6


def demand_rows(panel: DataFrame, instruments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Panel products with their choice shares, the terms of utility and the instruments.

    A carrier without flights of its own on the route has a frequency of 0.
    """
    rows = with_choice_shares(panel, sizes).join(instruments.select(*KEY, "rival_products", "rival_miles"), KEY)
    values = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) if c == "weekly_freq" else F.col(c).cast("double").alias(c)
              for c in [*TERMS, *INSTRUMENTS] if c != "n_connections"]
    return rows.select(*KEY, "share", "outside", *values)


def moments(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> dict[tuple, np.ndarray]:
    """Per group, the sums of products of every two ``columns`` and a leading one, over rows that have them all."""
    names = ["_one", *columns]
    rows = rows.dropna(subset=list(columns)).withColumn("_one", F.lit(1.0))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = [F.sum(F.col(names[i]).cast("double") * F.col(names[j])).alias(f"s{i}_{j}") for i, j in pairs]
    out = {}
    for row in rows.groupBy(*by).agg(*sums).collect():  # one row per group
        m = np.zeros((len(names), len(names)))
        for i, j in pairs:
            m[i, j] = m[j, i] = row[f"s{i}_{j}"] or 0.0
        out[tuple(row[c] for c in by)] = m
    return out


def least_squares(m: np.ndarray, x: list[int], z: list[int]) -> tuple[np.ndarray, np.ndarray, float, float]:
    """``(coefficients, standard errors, objective, r2)`` of the last column on columns ``x``, with instruments ``z``.

    ``m`` is a matrix of ``moments``. The objective is the sum of squares of the
    residuals' projection on the instruments. With ``z`` equal to ``x`` this is
    ordinary least squares.
    """
    scale = np.sqrt(np.maximum(np.diag(m), 1e-300))
    m = m / np.outer(scale, scale)
    y = len(m) - 1
    inverse = np.linalg.pinv(m[np.ix_(z, z)], hermitian=True)
    zx, zy = m[np.ix_(z, x)], m[z, y]
    spread = np.linalg.pinv(zx.T @ inverse @ zx, hermitian=True)
    b = spread @ (zx.T @ inverse @ zy)
    left = zy - zx @ b
    n = scale[0] ** 2
    squares = m[y, y] - 2 * b @ m[x, y] + b @ m[np.ix_(x, x)] @ b
    error = np.sqrt(np.clip(np.diag(spread) * squares / max(n - len(x), 1.0), 0, None))
    total = m[y, y] - m[0, y] ** 2
    unit = scale[y] / scale[x]
    return b * unit, error * unit, float(left @ inverse @ left * scale[y] ** 2), float(1 - squares / total) if total > 0 else float("nan")


def logit_demand_fit(rows: DataFrame) -> DataFrame:
    """Coefficients of the logit model over ``demand_rows``, by ordinary and by two-stage least squares.

    One row per estimator and term with its standard error, the number of
    products and the fit's r2; no rows where there are too few products.
    """
    columns = [*TERMS, *INSTRUMENTS, "utility"]
    found = moments(rows.withColumn("utility", F.log("share") - F.log("outside")), columns).get((), np.zeros((1, 1)))
    x = list(range(len(TERMS) + 1))
    exogenous = [0, *range(2, len(columns))]
    out = []
    if found[0, 0] > len(columns):
        for estimator, z in (("ols", x), ("2sls", exogenous)):
            b, error, _, r2 = least_squares(found, x, z)
            out += [(estimator, term, float(c), float(e), int(found[0, 0]), r2) for term, c, e in zip(["constant", *TERMS], b, error)]
    return rows.sparkSession.createDataFrame(out, "estimator string, term string, coef double, std_err double, n_obs bigint, r2 double")


def mean_utilities(share: np.ndarray, fare: np.ndarray, market: np.ndarray, sigma: float) -> np.ndarray:
    """The utilities at which types with fare coefficients ``sigma * TYPES`` choose each product by its ``share``.

    ``market`` numbers each product's market from 0, in order. With x_t the log
    of type t's sum of weights, a product's utility is
    ln(share) - ln(sum_t w_t exp(sigma v_t fare - x_t)); so only one number per
    type and market is unknown, whatever the number of products. They are
    approached from below: there, setting each x_t to the log of its sum never
    leads past the solution, and Newton's steps, shortened until they don't
    either, get there fast.
    """
    n = int(market.max()) + 1 if len(market) else 0
    taste = sigma * TYPES * fare[:, None]
    x = np.zeros((n, len(TYPES)))

    def sums(x):
        part = np.log(WEIGHTS) + taste - x[market]
        top = part.max(axis=1, keepdims=True)
        average = top[:, 0] + np.log(np.exp(part - top).sum(axis=1))
        chosen = share[:, None] * np.exp(np.minimum(taste - average[:, None], 700))  # each type's weight of each product
        total = 1 + np.stack([np.bincount(market, c, n) for c in chosen.T], axis=1)
        return average, np.exp(part - average[:, None]), chosen, total

    average, belongs, chosen, total = sums(x)
    for _ in range(1000):
        gap = np.log(total) - x
        # How log(total_t) changes with x_u.
        slope = np.zeros((n, len(TYPES), len(TYPES)))
        for t in range(len(TYPES)):
            for u in range(len(TYPES)):
                slope[:, t, u] = np.bincount(market, chosen[:, t] * belongs[:, u], n) / total[:, t]
        step = np.linalg.solve(np.eye(len(TYPES)) - slope, gap[..., None])[..., 0]
        for _ in range(12):
            average, belongs, chosen, total = sums(x + step)
            past = (np.log(total) - x - step < -1e-13).any(axis=1)
            if not past.any():
                break
            step[past] /= 2
        else:
            step[past] = gap[past]
            average, belongs, chosen, total = sums(x + step)
        x = x + step
        if np.abs(step).max(initial=0) < 1e-12:
            break
    return np.log(share) - average


def random_coefficient_demand(rows: DataFrame, steps: int = 11, width: float = 0.001) -> DataFrame:
    """The demand model for growing differences between consumers, and which of them fits best.

    Step k gives consumers a fare coefficient that varies by sigma = k * ``width``;
    step 0 is the logit model. One row per step with its two-stage estimates and
    the objective that the best step has smallest.
    """
    values = [c for c in [*TERMS, *INSTRUMENTS] if c != "n_connections"]
    whole = rows.groupBy(*MARKET).agg(F.collect_list(F.struct("n_connections", "share", *values)).alias("products"))

    def each(batches):
        for b in batches:
            lists = b.column(0)
            market, products = lists.value_parent_indices().to_numpy(), lists.flatten()
            share, fare = (products.field(c).to_numpy(zero_copy_only=False) for c in ("share", FARE))
            for k in range(steps):
                utility = mean_utilities(share, fare, market, k * width)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(k, pa.int32()), len(market)), products.field("n_connections"),
                                                  *(products.field(c) for c in values), pa.array(utility)],
                                                 ["step", "n_connections", *values, "utility"])

    schema = ", ".join(["step int", "n_connections tinyint", *(f"{c} double" for c in values), "utility double"])
    columns = [*TERMS, *INSTRUMENTS, "utility"]
    x, z = list(range(len(TERMS) + 1)), [0, *range(2, len(columns))]
    fits = []
    for (step,), m in sorted(moments(whole.select("products").mapInArrow(each, schema), columns, ["step"]).items()):
        b, _, objective, _ = least_squares(m, x, z)
        fits.append((step, step * width, *map(float, b), objective))
    best = min(fits, key=lambda f: (f[-1], f[0]))[0] if fits else None
    terms = ", ".join(f"{t} double" for t in ["constant", *TERMS])
    return rows.sparkSession.createDataFrame([(*f, f[0] == best) for f in fits],
                                             f"step int, sigma double, {terms}, objective double, best boolean")
