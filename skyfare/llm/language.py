"""Language of every word, and of the text, by a linear-chain conditional random field.

A word's features are itself, its prefixes, suffixes and letter trigrams, in
hashed slots. Transitions between neighbouring words' languages are learned
too, from sequences that switch language midway. Forward-backward gives each
word's probabilities in the light of its neighbours; a text's language is the
one with the largest sum. Long texts are read as chains of ``CHAIN`` words, all
chains of a batch side by side.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 16
CHAIN = 64
WINDOW = 16
CHUNK = 200_000


def letter_words(text: str) -> list[str]:
    """The lower-case words of ``text``: runs of letters, and of signs such as ``²`` only where letters are among them."""
    return [w for w in WORDS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_slots(word: str) -> list[int]:
    """Hashed slots of a lower-case word's features."""
    marked = f"<{word}>"
    parts = {"=" + word, "p" + word[:2], "p" + word[:3], "s" + word[-2:], "s" + word[-3:],
             *(marked[k:k + 3] for k in range(len(marked) - 2))}
    return [zlib.crc32(p.encode("utf-8", "replace")) % SLOTS for p in parts]


def chances(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place's label probabilities, and the expected number of transitions, of chains ``(n, length, labels)``."""
    e = np.exp(emission - emission.max(axis=2, keepdims=True))
    t = np.exp(transition)
    ahead, back = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for k in range(1, e.shape[1]):
        a = (ahead[:, k - 1] @ t) * e[:, k]
        ahead[:, k] = a / a.sum(axis=1, keepdims=True)
    moves = np.zeros_like(t)
    for k in range(e.shape[1] - 2, -1, -1):
        after = back[:, k + 1] * e[:, k + 1]
        pair = ahead[:, k, :, None] * t * after[:, None, :]
        moves += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = after @ t.T
        back[:, k] = b / b.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), moves


@dataclass
class Field:
    """The trained weights; ``labels`` are the languages in order."""

    labels: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def __post_init__(self):
        self.known: dict[str, int] = {}
        self.emission = np.zeros((1, len(self.labels)))

    def rows(self, words: list[str]) -> list[int]:
        """Rows of ``emission`` for ``words``; those met lately are remembered."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            if len(self.known) + len(new) > 400_000:
                self.known, self.emission = {}, self.emission[:1]
                new = list(dict.fromkeys(words))
            slots = [word_slots(w) for w in new]
            starts = np.cumsum([0, *map(len, slots[:-1])])
            values = np.add.reduceat(self.weights[np.concatenate(slots)], starts, axis=0)
            self.known.update(zip(new, range(len(self.emission), len(self.emission) + len(new))))
            self.emission = np.concatenate([self.emission, values])
        return [self.known[w] for w in words]

    def word_chances(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text ``(words, labels)``: the probability of each language for each word."""
        size = np.array([len(words) for words in texts], dtype=int)
        if not size.sum():
            return [np.zeros((0, len(self.labels))) for _ in texts]
        padded = -(-size // CHAIN) * CHAIN
        starts = np.cumsum(padded) - padded
        places = np.repeat(starts - (np.cumsum(size) - size), size) + np.arange(size.sum())
        rows = np.zeros(padded.sum(), dtype=int)
        rows[places] = self.rows([w for words in texts for w in words])
        found, _ = chances(self.emission[rows.reshape(-1, CHAIN)], self.transition)
        found = found.reshape(-1, len(self.labels))
        return [found[at:at + n] for at, n in zip(starts.tolist(), size.tolist())]


def fit_field(windows: list[tuple[list[str], str]], epochs: int = 3, seed: int = 7) -> Field:
    """Weights that maximise the likelihood of word windows and their languages.

    Windows are joined two by two in random order, so that about as many
    sequences switch language as the mix of languages implies.
    """
    labels = sorted({lang for _, lang in windows})
    field = Field(labels, np.zeros((SLOTS, len(labels))), np.zeros((len(labels), len(labels))))
    windows = [w for w in windows if len(w[0]) == WINDOW]
    if len(labels) < 2 or len(windows) < 2:
        return field
    rng = np.random.default_rng(seed)
    order = {lang: k for k, lang in enumerate(labels)}
    squares, moved = np.full_like(field.weights, 1e-6), np.full_like(field.transition, 1e-6)
    slots = [[word_slots(w) for w in words] for words, _ in windows]
    truth = np.array([order[lang] for _, lang in windows])
    for _ in range(epochs):
        pairs = rng.permutation(len(windows))[:len(windows) // 2 * 2].reshape(-1, 2)
        for part in np.array_split(pairs, max(1, len(pairs) // 64)):
            flat = [s for a, b in part for s in slots[a] + slots[b]]
            size = np.array([len(s) for s in flat])
            at = np.concatenate(flat)
            starts = np.cumsum(size) - size
            y = np.repeat(truth[part], WINDOW, axis=1)
            emission = np.add.reduceat(field.weights[at], starts, axis=0).reshape(len(part), 2 * WINDOW, -1)
            guess, moves = chances(emission, field.transition)
            miss = (np.eye(len(labels))[y] - guess).reshape(-1, len(labels)) / len(part)
            spread = np.repeat(miss, size, axis=0)
            used, back = np.unique(at, return_inverse=True)
            step = np.stack([np.bincount(back, spread[:, k], len(used)) for k in range(len(labels))], axis=1)
            squares[used] += step ** 2
            field.weights[used] += 0.2 * step / np.sqrt(squares[used])
            seen = np.zeros_like(moves)
            np.add.at(seen, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            step = (seen - moves) / len(part) - 1e-3 * field.transition
            moved += step ** 2
            field.transition += 0.2 * step / np.sqrt(moved)
    return field


def fit_language(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                 sample: int = 1000, windows: int = 4) -> Field:
    """A field learned from up to ``sample`` texts of each language in ``docs``, ``windows`` spread over each text.

    The texts are those with the smallest id hashes; rows without language or
    text are ignored.
    """
    def each(batches):
        for b in batches:
            found = []
            for text, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = letter_words(text)
                if 0 < len(words) < WINDOW:  # a short text fills one window by repeating itself
                    words = (words * WINDOW)[:WINDOW]
                last = len(words) - WINDOW
                for at in sorted({last * k // max(windows - 1, 1) for k in range(windows)}) if last >= 0 else []:
                    found.append((" ".join(words[at:at + WINDOW]), lang))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in range(2)], ["words", "lang"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = known.groupBy(lang_col).count().collect()
    limits = {r[0]: min(1.0, sample / r["count"]) for r in share}
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000 < F.coalesce(
        *(F.when(F.col(lang_col) == lang, F.lit(part)) for lang, part in limits.items()), F.lit(0.0))
    rows = (known.where(chosen).select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
            .mapInArrow(each, "words string, lang string").collect())
    return fit_field(sorted((r["words"].split(), r["lang"]) for r in rows))


def label_language(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row; the score is the language's mean probability over all words.

    ``und`` with score 0 for a text that is null or has no letter, or when no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((field.labels, field.weights, field.transition))

    def each(batches):
        field = Field(*shared.value)
        for b in batches:
            found, held, size = [], [], 0
            for text in b.column(1).to_pylist():
                held.append(letter_words(text or "") if field.labels else [])
                size += len(held[-1])
                if size >= CHUNK:
                    found += judged(field, held)
                    held, size = [], 0
            found += judged(field, held)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    def judged(field, texts):
        for chance in field.word_chances(texts):
            mean = chance.mean(axis=0) if len(chance) else None
            yield ("und", 0.0) if mean is None else (field.labels[int(mean.argmax())], float(min(mean.max(), 1.0)))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, "id long, lang_pred string, score double")
