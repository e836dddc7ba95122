"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The lexicon is learned: words that occur in clearly more toxic labelled texts
than their frequency explains. A text's features are how many lexicon words it
holds and how densely, how often they stand near a second-person pronoun, and
its rates of capitals, exclamation marks, other punctuation, digits and
obfuscated words (letters with symbols or digits between them). Spark ML trains
the trees on one part of the labelled sample and calibrates them on the other.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.boosting import fit_trees, tree_probability
from skyfare.session import stored

WORDS = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_][*@$#!0-9][^\W\d_]")
# Second-person pronouns of the corpus's languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes "
                          "vous votre vos usted ustedes ti tus vosotros vuestro".split())
NEAR = 4
FEATURES = ["words", "hits", "different_hits", "hit_density", "hit_weight", "near_you", "capitals", "exclamations",
            "punctuation", "digits", "obfuscated"]


def toxic_lexicon(rows: DataFrame, size: int = 400) -> dict[str, float]:
    """Word -> weight of the ``size`` most telling words of the labelled ``rows`` (text, toxic).

    A word counts once per text. Its weight is the number of standard
    deviations by which its toxic texts exceed their expected number.
    """
    def words(batches):
        for b in batches:
            found = [(w, y) for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                     for w in set(WORDS.findall((t or "").lower()))]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                              pa.array([y for _, y in found], pa.float64())], ["word", "toxic"])

    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    counts = (rows.select("text", "toxic").mapInArrow(words, "word string, toxic double")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).where("toxic >= 3"))
    expected = F.col("n") * share
    weight = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 0.1)
    best = counts.select("word", weight.alias("weight")).where("weight > 4").orderBy(F.desc("weight"), "word").limit(size)
    return {r["word"]: r["weight"] for r in best.collect()}


def text_features(text: str | None, lexicon: dict[str, float]) -> tuple[float, ...]:
    """The values of ``FEATURES``; zeros for a null or empty text."""
    text = text or ""
    words = WORDS.findall(text.lower())
    hits = [k for k, w in enumerate(words) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in hits)
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=128)
    total = max(len(text), 1)
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    found = {words[k] for k in hits}
    return (float(np.log1p(len(words))), float(len(hits)), float(len(found)), 100 * len(hits) / max(len(words), 1),
            float(sum(lexicon[w] for w in found)), float(near), float(count[65:91].sum() / total),
            float(count[33] / total), float(marks / total), float(count[48:58].sum() / total),
            100 * len(OBFUSCATED.findall(text)) / max(len(words), 1))


def with_features(rows: DataFrame, lexicon: dict[str, float], key: str, kind: str) -> DataFrame:
    """``key`` (of SQL type ``kind``) and the features of each row's ``text``."""
    def each(batches):
        for b in batches:
            found = [text_features(t, lexicon) for t in b.column(1).to_pylist()]
            columns = zip(*found) if found else [[]] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, pa.float64()) for c in columns)], [key, *FEATURES])

    return rows.select(key, "text").mapInArrow(each, f"{key} {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", sample: int = 20_000) -> DataFrame:
    """``(id, score)`` per row of ``docs``: the calibrated probability that the whole text is toxic.

    At most ``sample`` of the ``labels`` (ids and 0/1 labels) are learnt from,
    those with the smallest id hashes; a fifth of them calibrates. Null ids and
    labels are ignored there; null and empty texts are scored like any other.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("double").alias("toxic"))
             .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(sample))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    seen = stored(texts.join(F.broadcast(known), F.col("id") == F.col("_id")).select("id", "text", "toxic"), "toxicity-sample")
    judges = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    lexicon = toxic_lexicon(seen.where(~judges))
    # The key carries the label, its sign the part of the sample.
    coded = seen.select(F.when(judges, -1 - F.col("toxic")).otherwise(1 + F.col("toxic")).alias("part"), "text")
    rows = stored(with_features(coded, lexicon, "part", "double").withColumn("toxic", F.abs("part") - 1).coalesce(2),
                  "toxicity-features")
    model = fit_trees(rows.where("part > 0"), FEATURES, "toxic")
    raw = tree_probability(with_features(texts, lexicon, "id", "long"), model, FEATURES, "raw")
    held = tree_probability(rows.where("part < 0"), model, FEATURES, "raw").select("raw", "toxic")
    if isinstance(model, float) or held.isEmpty():
        return raw.select("id", F.col("raw").alias("score"))
    point = array_to_vector(F.array("raw")).alias("point")
    steps = IsotonicRegression(featuresCol="point", labelCol="toxic", predictionCol="step").fit(held.select(point, "toxic"))
    # Steps are flat; a little of the trees' own probability keeps their order inside a step.
    return steps.transform(raw.select("id", "raw", point)).select("id", (0.98 * F.col("step") + 0.02 * F.col("raw")).alias("score"))
