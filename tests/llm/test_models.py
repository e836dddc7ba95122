"""Learned operators: held-out accuracy on the tables, defined answers for odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyfare.llm import language, neighbours, quality, queries, toxicity, urls


def held_out(spark, data, result, label, name):
    labels = spark.read.parquet(f"{data}/{label}.parquet").select("doc_id", name)
    return result.where("held_out").join(labels, "doc_id").where(F.col(name).isNotNull()).toPandas()


def test_quality_and_toxicity_on_held_out_labels(spark, sf001):
    rows = held_out(spark, sf001, queries.document_quality(spark, sf001), "labels", "quality")
    assert (rows.predicted == rows.quality).mean() > 0.9
    rows = held_out(spark, sf001, queries.document_toxicity(spark, sf001), "labels", "toxic")
    assert (rows.predicted == rows.toxic).mean() > 0.93 and rows.score.between(0, 1).all()


def test_language_on_held_out_texts(spark, sf001):
    rows = held_out(spark, sf001, queries.document_language(spark, sf001), "documents", "lang")
    assert (rows.lang_pred == rows.lang).mean() > 0.97


def test_words_of_switched_text_get_their_own_language():
    english, german = "the cat and the dog were in the house".split(), "der hund und die katze sind im haus".split()
    rng = np.random.default_rng(1)
    windows = [([str(w) for w in rng.choice(words, language.WINDOW)], name) for words, name in ((english, "en"), (german, "de"))
               for _ in range(100)]
    field = language.fit_field(windows)
    chance, = field.word_chances([english + german])
    assert [field.labels[k] for k in chance.argmax(axis=1)] == ["en"] * len(english) + ["de"] * len(german)


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(2)
    emission, transition = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 4), axis=-1).reshape(-1, 4)
    weight = np.exp([sum(emission[0, k, s] for k, s in enumerate(p)) + sum(transition[a, b] for a, b in zip(p, p[1:]))
                     for p in paths])
    want = np.array([[weight[paths[:, k] == s].sum() for s in range(3)] for k in range(4)]) / weight.sum()
    assert np.allclose(language.chances(emission, transition)[0][0], want)


def test_odd_texts_are_scored(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    scores = toxicity.score_toxicity(odd_docs, none).collect()
    assert len(scores) == odd_docs.count() and {r["score"] for r in scores} == {0.5}
    model = quality.fit_quality(odd_docs, none, "quality")
    assert {r["score"] for r in quality.score_quality(odd_docs, model).collect()} == {0.5}
    assert quality.keep_quality(odd_docs, model).count() == odd_docs.count()
    field = language.fit_field([(["wort"] * language.WINDOW, "de"), (["word"] * language.WINDOW, "en")])
    found = {r["id"]: r["lang_pred"] for r in language.label_language(odd_docs, field).collect()}
    assert found[3] == found[4] == found[5] == "und" and found[7] in ("de", "en")


def test_urls_by_rules_and_model(spark, sf001):
    made = [(1, "http://WWW.Example.com/en/x?a=1"), (2, "https://m.example.com/en/7#t"), (3, "ftp://a.com"), (4, None),
            (5, "no scheme/en/"), (6, "https://x.example.net/fr/1"), (7, "https://notexample.com/en/"), (7, "https://b.net/de/")]
    found = urls.judge_urls(spark.createDataFrame(made, "page_id long, url string"), queries.URL_RULES)
    got = {(r["id"], r["host"], r["path"], r["rule"]) for r in found.collect()}
    assert got == {(1, "www.example.com", "/en/x", "www.example.com/en/"), (2, "m.example.com", "/en/7", "example.com/en/"),
                   (3, "a.com", "", None), (4, "", "", None), (5, "", "", None), (6, "x.example.net", "/fr/1", "net/fr/"),
                   (7, "notexample.com", "/en/", "com/"), (7, "b.net", "/de/", None)}
    judged = queries.judged_urls(spark, sf001).where("rule is not null").toPandas()
    blocked = judged.rule.isin(["example.com/en/", "net/es/", "net/fr/"])
    assert ((judged.verdict == "block") == blocked).all() and ((judged.block_probability > 0.5) == blocked).mean() > 0.9


def test_copied_urls_do_not_crowd_out_others(spark):
    """All urls are made up."""
    made = [f"https://h{k}.{end}/{k % 7}" for k in range(100) for end in ("com/news", "net/fr") for _ in range(60)]
    asked = [f"https://h{k}.org/{part}/{k % 7}" for k in range(20) for part in ("news", "fr")]
    pages = spark.createDataFrame(list(enumerate(asked + made)), "page_id long, url string")
    found = urls.judge_urls(pages, queries.URL_RULES, sample=100).where("rule is null").collect()
    assert len(found) == 40 and all(r["verdict"] == ("block" if "/fr/" in r["path"] else "allow") for r in found)


@pytest.mark.parametrize("copies", [1, 40])
def test_neighbours_match_brute_force(spark, copies):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(1, 8)), copies, axis=0)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] + [1.0] * 7), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query, part in found.groupby("query_id"):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        want = np.lexsort((np.arange(len(unit)), -cosine))[:5]
        right += len(set(want) & set(part.vec_id))
        assert np.allclose(part.sort_values("rank").score, cosine[part.sort_values("rank").vec_id], atol=1e-9)
    assert right >= 0.9 * 5 * len(range(0, len(vectors), 50))


def test_neighbours_in_many_groups_of_near_copies(spark):
    """Each group is an island of the graph, and there are more of them than a search keeps nodes."""
    rng = np.random.default_rng(8)
    groups = rng.normal(size=(400, 1, 32)) + 0.01 * rng.normal(size=(400, 40, 32))
    vectors = groups.reshape(-1, 32)[rng.permutation(16_000)]
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 200 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for query, part in found.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        right += len(set(np.argsort(-cosine)[:5]) & set(part.vec_id))
    assert right >= 0.95 * 5 * 80


def test_neighbours_of_none(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(none, F.col("vec_id") % 50 == 0).count() == 0


def test_number_signs_are_no_letters_and_short_texts_teach(spark):
    docs = spark.createDataFrame([(k, t, lang) for k, (t, lang) in enumerate([("guten tag", "de"), ("good day", "en")] * 20)],
                                 "doc_id long, text string, lang string")
    field = language.fit_language(docs)
    odd = spark.createDataFrame([(1, "½ ² 12"), (2, "guten tag ²"), (3, "good"), (4, "Ⅷ")], "doc_id long, text string")
    assert {r["id"]: r["lang_pred"] for r in language.label_language(odd, field).collect()} == {1: "und", 2: "de", 3: "en", 4: "und"}
