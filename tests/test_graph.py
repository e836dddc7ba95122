"""Route network algorithms against brute force on small graphs."""

import numpy as np

from skyfare.operators.graph import component_roots, connected_components, pagerank


def test_components(spark):
    edges = [(1, "B", "A"), (1, "C", "B"), (1, "X", "Y"), (1, None, "Q"), (2, "A", "Z")]
    df = spark.createDataFrame(edges, "year int, src string, dst string")
    got = {(r["year"], r["node"]): (r["component"], r["n_nodes"]) for r in connected_components(df).collect()}
    assert got == {(1, "A"): ("A", 3), (1, "B"): ("A", 3), (1, "C"): ("A", 3), (1, "X"): ("X", 2),
                   (1, "Y"): ("X", 2), (2, "A"): ("A", 2), (2, "Z"): ("A", 2)}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("2020 as year", "format_string('%05d', id) as src", "format_string('%05d', id + 1) as dst")
    got = connected_components(chain).groupBy("component", "n_nodes").count().collect()
    assert [tuple(r) for r in got] == [("00000", 1501, 1501)]


def test_roots_of_self_edges_and_empty_input(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (None, 4)], "src long, dst long")
    got = {r["node"]: r["root"] for r in component_roots(df).collect()}
    assert got[1] == 1 and got[2] == got[3] and set(got) == {1, 2, 3}
    assert component_roots(df.limit(0)).count() == 0


def test_pagerank_matches_power_iteration(spark):
    edges = [("A", "B", 3.0), ("A", "C", 1.0), ("B", "C", 2.0), ("C", "A", 1.0), ("C", "D", 1.0), ("E", "A", 0.0)]
    df = spark.createDataFrame([(2020, a, b, w) for a, b, w in edges], "year int, src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df, tol=1e-8).collect()}
    nodes = ["A", "B", "C", "D"]
    ix = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((4, 4))
    for a, b, w in edges:
        if w > 0:
            m[ix[b], ix[a]] += w
    out = m.sum(0)
    r = np.full(4, 0.25)
    for _ in range(2000):
        r = 0.15 / 4 + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + r[out == 0].sum() / 4)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[ix[n]]) / r[ix[n]] < 1e-6
