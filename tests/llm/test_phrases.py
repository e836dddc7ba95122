"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from skyfare.llm import phrases
from skyfare.llm.phrases import collocations, distinct_counts, phrase_counts
from skyfare.llm.words import Words


def plain_collocations(rows, longest, least, absorb, top):
    times, words = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[group] += len(found)
            for size in range(1, longest + 1):
                times[group].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for group, count in times.items():
        often = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in often.items():
            if any(n >= absorb * a and inside(p, q) for q, n in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                        for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(group, k, p.decode(), -a, left, right, words[group], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], start=1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(5)
    vocabulary = np.array(["the", "of", "New", "new", "york", "çedilla", "漢字", "x", "e.g", "it's", "a b"])
    rows = []
    for k in range(400):
        chosen = vocabulary[np.minimum(rng.geometric(0.3, 12) - 1, len(vocabulary) - 1)]
        signs = rng.choice([" ", "  ", "\t", ", ", ".\n", " ; "], 12, p=[0.6, 0.1, 0.1, 0.1, 0.05, 0.05])
        rows.append(([None, "en", "fr"][k % 3], "".join(w + s for w, s in zip(chosen, signs))))
    return rows + [("en", "All rights reserved worldwide"), ("en", None), ("fr", ""), ("de", " ,"), (None, "y")] * 12


def test_collocations_equal_plain_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for longest, least, top in ((3, 10, 2000), (4, 5, 7), (2, 10, 2000)):
        got = collocations(docs, group_col="lang", longest=longest, least=least, top=top)
        assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, longest, least, 0.5, top)


def test_odd_rows(spark, odd_docs):
    counts = {r["phrase"]: r["n"] for r in phrase_counts(odd_docs, least=3).collect()}
    assert counts["alpha beta gamma"] == 3 and counts["漢字"] == 3000 and counts["😀 ñandú"] == 2999
    assert collocations(odd_docs.limit(0)).count() == 0


def test_distinct_counts_renumbers_wide_columns():
    rng = np.random.default_rng(6)
    columns = [rng.choice([0, 3, 2**40], 500) for _ in range(4)]
    found, counts = distinct_counts(columns)
    assert dict(zip(zip(*(c.tolist() for c in found)), counts.tolist())) == Counter(zip(*(c.tolist() for c in columns)))


def test_more_text_makes_more_lists(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LIST", 100)
    docs = spark.createDataFrame([("one two " * 1000,), (None,)], "text string")
    assert phrases.list_count(docs) == 80 and phrases.list_count(docs.union(docs)) == 160
    assert {r["phrase"]: r["n"] for r in phrase_counts(docs).collect()}["one two one"] == 999


def test_lists_of_phrases_are_small_and_come_back_whole():
    rng = random.Random(3)
    texts = pa.array([" ".join(rng.choice(["river", "stone", "cloud", "lamp", "field"]) + str(rng.randrange(30)) for _ in range(4000))])
    lists = phrases.packed(Words(texts, phrases.KINDS), pa.array(["en"]).dictionary_encode(), 3, 4)
    back = pa.Table.from_batches(phrases.summed(iter([lists]), 1)).to_pylist()
    words = texts[0].as_py().split(" ")
    want = Counter(" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    assert {r["phrase"]: r["n"] for r in back} == want
    assert 2 * lists.column(lists.schema.get_field_index("phrases")).nbytes < sum(len(p) + 1 for p in want)
