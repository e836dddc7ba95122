"""Quality classifier on random-indexing word vectors.

Random indexing: every token has a fixed sparse random vector, and its word
vector is the sum of the random vectors of its neighbours over the whole
corpus. Tokens share ``BUCKETS`` hashed slots, so the vectors have a fixed size
however large the vocabulary grows. A document's features are the mean of its
word vectors and the mean product of neighbouring ones (which shows repetition
and lists). A two-layer network turns them into a probability, and a
temperature fitted on labels that the network has not seen calibrates it.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.words import small_batches

BUCKETS = 1 << 14
SIZE = 32
NONZERO = 2
TOKENS = re.compile(r"\w+|[^\w\s]+")
CHUNK = 200_000


class _Slots(dict):
    """Token -> hashed slot, remembered for the tokens met lately."""

    def __missing__(self, token: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        slot = self[token] = zlib.crc32(token.encode("utf-8", "replace")) % BUCKETS
        return slot


_slots = _Slots()


def _chunks(texts: list[str | None]):
    """``(slots, starts)`` of the texts in order, about ``CHUNK`` tokens at a time.

    Each text is followed by the empty slot ``BUCKETS``, so that no token
    neighbours the next text's.
    """
    tokens, starts = [], []
    for text in texts:
        starts.append(len(tokens))
        tokens += [_slots[t] for t in TOKENS.findall(text or "")]
        tokens.append(BUCKETS)
        if len(tokens) >= CHUNK:
            yield np.array(tokens), np.array(starts)
            tokens, starts = [], []
    if starts:
        yield np.array(tokens), np.array(starts)


def word_vectors(docs: DataFrame, text_col: str = "text", seed: int = 7) -> np.ndarray:
    """Unit word vectors per slot, ``(BUCKETS + 1, SIZE)``, from the neighbours of every token of ``docs``.

    Each task sums its own texts; Spark adds the sums. The sums are whole
    numbers, so the result does not depend on how the rows are dealt out.
    """
    rng = np.random.default_rng(seed)
    place = rng.integers(0, SIZE, (BUCKETS + 1, NONZERO))
    sign = rng.choice([-1.0, 1.0], (BUCKETS + 1, NONZERO))
    sign[BUCKETS] = 0

    def each(batches):
        total = np.zeros((BUCKETS + 1) * SIZE)
        for b in batches:
            for t, _ in _chunks(b.column(0).to_pylist()):
                for word, near in ((t[1:], t[:-1]), (t[:-1], t[1:])):
                    for k in range(NONZERO):
                        total += np.bincount(word * SIZE + place[near, k], sign[near, k], len(total))
        sums = total.reshape(-1, SIZE)[:BUCKETS].astype(np.int64)
        met = np.nonzero(sums.any(axis=1))[0]
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c) for c in sums[met].T)],
                                         ["slot", *(f"v{k}" for k in range(SIZE))])

    schema = "slot long, " + ", ".join(f"v{k} long" for k in range(SIZE))
    rows = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(each, schema).groupBy("slot")
            .agg(*(F.sum(f"v{k}").alias(f"v{k}") for k in range(SIZE))).toPandas().to_numpy())
    out = np.zeros((BUCKETS + 1, SIZE), dtype=np.float32)
    out[rows[:, 0].astype(int)] = rows[:, 1:]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """One row of ``2 * SIZE`` features per text; zeros for a text without tokens."""
    parts = [np.zeros((0, 2 * SIZE), dtype=np.float32)]
    for t, starts in _chunks(texts):
        v = vectors[t]
        both = np.concatenate([v, v * np.concatenate([v[1:], v[:1]])], axis=1)
        length = np.diff(np.append(starts, len(t))) - 1
        parts.append(np.add.reduceat(both, starts, axis=0) / np.maximum(length, 1)[:, None])
    return np.concatenate(parts)


@dataclass
class Network:
    """tanh layer and logistic output over standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.w1 + self.b1) @ self.w2 + self.b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7) -> Network:
    """Adam on the log loss over four fifths of the rows; the temperature minimises it on the last fifth.

    Without rows of both classes the network always answers with their share
    (0.5 if there are no rows).
    """
    rng = np.random.default_rng(seed)
    n = x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    net = Network(np.zeros(n), np.ones(n), rng.normal(0, n ** -0.5, (n, hidden)), np.zeros(hidden), np.zeros(hidden),
                  float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return net
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    net.mean, net.spread = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
    net.w2 = rng.normal(0, hidden ** -0.5, hidden)
    moments = [[0.0, 0.0] for _ in range(4)]
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 256)):
            z = (x[part] - net.mean) / net.spread
            h = np.tanh(z @ net.w1 + net.b1)
            d = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -30, 30))) - y[part]) / len(part)
            dh = d[:, None] * net.w2 * (1 - h * h)
            step += 1
            for k, (name, g) in enumerate((("w1", z.T @ dh + 1e-4 * net.w1), ("b1", dh.sum(axis=0)),
                                           ("w2", h.T @ d + 1e-4 * net.w2), ("b2", d.sum()))):
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                move = 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, name, getattr(net, name) - move)
    if len(held):
        logit = net.logit(x[held])
        missed = np.where(y[held] > 0, -logit, logit)
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: np.logaddexp(0, missed / t).mean()))
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                sample: int = 20_000) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs`` and a network fitted on at most ``sample`` labelled ones.

    ``labels`` holds ids and 0/1 labels; null ids and labels are ignored. The
    sample is the rows with the smallest id hashes, the same on every run.
    """
    vectors = word_vectors(docs, text_col)
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    seen = texts.join(F.broadcast(known), F.col("id") == F.col("_id")).select("text", "_label")

    def each(batches):
        for b in batches:
            rows = pooled(b.column(0).to_pylist(), vectors)
            yield pa.RecordBatch.from_arrays([b.column(1), *(pa.array(c.astype(float)) for c in rows.T)],
                                             ["y", *(f"x{k}" for k in range(2 * SIZE))])

    rows = seen.mapInArrow(each, "y double, " + ", ".join(f"x{k} double" for k in range(2 * SIZE))).toPandas().to_numpy()
    rows = rows[np.lexsort(rows.T)]
    return vectors, fit_network(rows[:, 1:], rows[:, 0])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, Network], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row: the probability of label 1 for the whole text, also for null and empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches):
        vectors, net = shared.value
        for b in small_batches(batches, 1):
            score = net(pooled(b.column(1).to_pylist(), vectors))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(score.astype(float))], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, "id long, score double")


def keep_quality(docs: DataFrame, model: tuple[np.ndarray, Network], threshold: float = 0.3,
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with their columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def each(batches):
        vectors, net = shared.value
        for b in small_batches(batches, at):
            yield b.filter(pa.array(net(pooled(b.column(at).to_pylist(), vectors)) >= threshold))

    return docs.mapInArrow(each, docs.schema)
