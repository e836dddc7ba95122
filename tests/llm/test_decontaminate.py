"""Containment search against brute force over all documents and items."""

import random

from skyfare.llm import decontaminate


def shingles(text):
    words = text.lower().replace(",", " ").split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 3)
    items = [(k, ", ".join(word() for _ in range(rng.randint(3, 40)))) for k in range(40)] + [(99, None), (98, "")]
    docs = []
    for k in range(120):
        inside = (items[k % 40][1] or "").split(", ")
        for _ in range(rng.randint(0, 2)):
            inside[rng.randrange(len(inside))] = "changed"
        docs.append((k, " ".join([*(word() for _ in range(rng.randint(0, 80))), *inside, word()]).upper()))
    docs += [(200, None), (201, ""), (None, items[5][1])]
    want = {(d, i) for d, t in docs if t and d is not None for i, q in items if q and shingles(q)
            and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    df = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contained_items(df, known)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 30
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(df, known).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in want}


def test_items_that_quote_one_passage(spark):
    """A document that quotes it too holds none of them, unless it has the rest as well."""
    passage = " ".join(f"common{k}" for k in range(12))
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(20))
    items = spark.createDataFrame([(k, f"{passage} {own(k)}") for k in range(60)], "item_id long, text string")
    docs = [(k, f"before {passage} after") for k in range(40)] + [(100, f"so {passage} {own(7)} it ends")]
    found = decontaminate.contained_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(100, 7)]


def test_script_without_spaces(spark):
    items = spark.createDataFrame([(1, "今天天气很好我们去公园")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "他说今天天气很好我们去公园散步"), (2, "今天我们在家")], "doc_id long, text string")
    assert [r["doc_id"] for r in decontaminate.contained_items(docs, items).collect()] == [1]


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "beta gamma delta epsilon zeta eta", "x")], "item_id long, text string, doc_id string")
    assert {r["doc_id"] for r in decontaminate.contained_items(odd_docs, items).collect()} == {1, 2}
    assert decontaminate.contained_items(odd_docs, items.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(odd_docs.limit(0), items).count() == 0
