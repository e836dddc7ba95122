"""Periodic runs against a plain loop over all periods."""

import numpy as np

from skyfare.llm.runs import WaveletTree, collapse_runs, periodic_runs


def plain_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(min_length, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_those_of_a_plain_loop():
    rng = np.random.default_rng(1)
    for trial in range(600):
        words = rng.integers(0, rng.choice([1, 2, 3, 30]), rng.integers(1, 150))
        if trial % 2:  # a periodic tail behind a random start
            start = int(rng.integers(0, len(words)))
            period = 1 + (len(words) - start) // int(rng.integers(2, 9))
            words = np.array([words[i if i < start else start + (i - start) % period] for i in range(len(words))])
        least = int(rng.choice([2, 5, 12, 20]))
        got = [(s, p, n) for s, n, p in periodic_runs(np.append(words, 99), least).tolist()]
        assert got == plain_runs(words.tolist(), least), (least, words.tolist())


def test_wavelet_tree_counts_and_selects():
    rng = np.random.default_rng(2)
    for n in (1, 63, 64, 65, 300):
        values = rng.permutation(n)
        tree = WaveletTree(values)
        left, right = np.sort(rng.integers(0, n + 1, (2, 200)), axis=0)
        limit = rng.integers(0, n + 1, 200)
        assert tree.count_below(left, right, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(left, right, limit)]
        some = left < right
        left, right = left[some], right[some]
        nth = rng.integers(0, right - left)
        assert tree.nth(left, right, nth).tolist() == [sorted(values[a:b])[k] for a, b, k in zip(left, right, nth)]


def test_only_the_first_period_stays(spark):
    # Made-up texts: a repeated passage between other words, the same again, and one without runs.
    text = "so  it begins\n" + "one two three four " * 4 + "and ends"
    docs = spark.createDataFrame([(1, text, 5), (1, text, 6), (2, "no runs here", 7), (3, None, 8), (4, " \n", 9)],
                                 "doc_id long, text string, runs int")
    found = [(r["id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()]
    one = (1, [(3, 16, 4)], "so it begins one two three four and ends")
    assert found == [one, one, (2, [], "no runs here"), (3, [], ""), (4, [], "")]


def test_odd_rows(odd_docs):
    found = {r["id"]: r for r in collapse_runs(odd_docs).collect()}
    assert len(found) == 8
    assert [tuple(x) for x in found[7]["runs"]] == [(0, 12000, 4)]
    assert found[7]["collapsed"] == "ñandú über 漢字 😀"
    assert collapse_runs(odd_docs.limit(0)).count() == 0
