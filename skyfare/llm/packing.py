"""Packing token sequences by cutting-stock column generation.

Every document is cut into pieces of at most one sequence. How many pieces have
each length is all that the plan needs: a linear program over that histogram
chooses how often to use each pattern (a multiset of lengths that fits into a
sequence), and a knapsack over the program's prices finds the patterns worth
adding, until none would lower the bound noticeably. Patterns are used a whole
number of times, the few pieces left over fill sequences first-fit, and the
pieces of each length, ranked, take the patterns' slots in order.

The histogram has ``CLASSES`` lengths at most (rounded up to fill whole steps),
so the plan's cost does not depend on the number of documents. Texts, tokens
and pieces stay with Spark.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfare.session import stored

CLASSES = 256
# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII characters only, where ranges of characters do.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Byte-level vocabularies write bytes that are no visible Latin-1 characters as the characters from 256 on.
HIDDEN = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}


class Encoder(dict):
    """Byte-level BPE ids of a text as little-endian unsigned 32-bit integers.

    Merges never cross the pieces of ``SPLIT``, so the ids of pieces met lately
    are remembered. New ones go straight to the vocabulary's merges, without
    being split again. A text with one of the vocabulary's special strings is
    encoded in one go.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= 400_000:
            self.clear()
        tokens = self.merges.tokenize(piece.encode().decode("latin-1").translate(HIDDEN))
        ids = self[piece] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self.whole(text)
        return b"".join([self[p] for p in (ASCII_SPLIT if text.isascii() else SPLIT).findall(text)])


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: each document's ids and ``end_id``, cut at every ``capacity``."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def each(batches):
        encoder = _encoder(vocabulary.value)
        for b in batches:
            rows = []
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = encoder.ids(text or "") + end
                n = len(ids) // 4
                rows += [(doc, at, min(capacity, n - at), zlib.crc32(ids[4 * at:4 * (at + capacity)]), n)
                         for at in range(0, n, capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5, names)

    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return ids.mapInArrow(each, ", ".join(f"{n} long" for n in names))


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int, most: int = 24) -> tuple[float, list[np.ndarray]]:
    """The price of the dearest multiset of ``sizes`` that fits into ``capacity``, and some of the dearest ones.

    An unbounded knapsack by dynamic programming; the multisets returned are
    the best one that holds each size, dearest first.
    """
    worth = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if fits[room]:
            with_each = prices[:fits[room]] + worth[room - sizes[:fits[room]]]
            k = with_each.argmax()
            if with_each[k] > worth[room] + 1e-12:
                worth[room], last[room] = with_each[k], k
    holding = prices + worth[capacity - sizes]
    found = []
    for k in np.argsort(-holding, kind="stable")[:most].tolist():
        pattern = np.zeros(len(sizes))
        pattern[k] = 1
        room = capacity - int(sizes[k])
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                pattern[last[room]] += 1
                room -= int(sizes[last[room]])
        found.append(pattern)
    return worth[capacity], found


def cutting_plan(demand: dict[int, int], capacity: int = CLASSES, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """``(times, {size: copies})`` patterns that hold exactly ``demand[size]`` pieces of each size.

    Columns are generated until the linear program is within ``gap`` of its
    lower bound (the pieces' worth over the dearest pattern's), or until a dozen
    rounds in a row hardly lower it. Any such plan holds every piece.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes.tolist()], dtype=float)
    # Slightly uneven demands keep the simplex steps from standing still.
    times = need * (1 + 1e-7 * np.arange(len(need)))
    columns, inverse = np.eye(len(sizes)), np.eye(len(sizes))

    def bring_in(pattern: np.ndarray, out: int, change: np.ndarray) -> None:
        nonlocal inverse
        used = times[out] / change[out]
        times[:] = np.maximum(times - used * change, 0)
        times[out] = used
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse = inverse - change[:, None] * row
        inverse[out] = row

    # Start from first-fit patterns, each used until one of its sizes is gone.
    single = np.ones(len(sizes), dtype=bool)
    while single.any():
        room, pattern = capacity, np.zeros(len(sizes))
        for k in np.nonzero(single)[0][::-1].tolist():
            pattern[k] = min(room // int(sizes[k]), np.ceil(times[k]))
            room -= int(pattern[k]) * int(sizes[k])
        gone = int(np.where(pattern > 0, times / np.maximum(pattern, 1), np.inf).argmin())
        bring_in(pattern, gone, pattern)
        single[gone] = False

    # Prices are drawn towards the best ones so far, which start at the sizes' own shares of a sequence.
    best, bound, pull = sizes / capacity, float(need @ sizes) / capacity, 0.9
    stalled = 0
    while times.sum() > bound * (1 + gap) and stalled < 12:
        before = times.sum()
        prices = pull * best + (1 - pull) * inverse.sum(axis=0)
        worth, patterns = best_patterns(sizes, prices, capacity)
        if need @ prices / worth > bound:
            best, bound = prices / worth, float(need @ prices / worth)
        added = False
        for pattern in patterns:
            if inverse.sum(axis=0) @ pattern <= 1 + 1e-7:  # not worth adding, at least after the ones before
                continue
            added = True
            change = inverse @ pattern
            ratio = np.where(change > 1e-7, times / np.where(change > 1e-7, change, 1), np.inf)
            bring_in(pattern, int(ratio.argmin()), change)
        if not added and pull == 0:
            break
        pull = 0.9 if added else max(pull - 0.3, 0)
        stalled = 0 if times.sum() < before * (1 - gap / 20) else stalled + 1
    whole = np.floor(times + 1e-6).astype(int)
    left = np.rint(need - columns @ whole).astype(int)
    while (left < 0).any():  # rounding took a pattern once too often
        k = int(np.nonzero((columns[np.nonzero(left < 0)[0][0]] > 0) & (whole > 0))[0][0])
        whole[k] -= 1
        left = np.rint(need - columns @ whole).astype(int)
    plan = [(int(n), {int(s): int(c) for s, c in zip(sizes, columns[:, k]) if c}) for k, n in enumerate(whole) if n]
    rest: list[list] = []
    for size, count in zip(sizes.tolist()[::-1], left.tolist()[::-1]):
        for _ in range(count):
            fit = next((r for r in rest if r[0] >= size), None)
            if fit is None:
                rest.append(fit := [capacity, Counter()])
            fit[0] -= size
            fit[1][size] += 1
    return plan + [(1, dict(r[1])) for r in rest]


def pack(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 1024) -> DataFrame:
    """Where every piece of every document lies: its sequence and offset there.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A null or empty text is one piece, its end id. Repeated rows are packed as
    often as they occur. A sequence's pieces leave no gap; what lies behind the
    last one, a few ids, is padding.
    """
    cut = stored(pieces(docs, vocabulary_path or default_vocabulary(), id_col, text_col, capacity), "pieces")
    step = -(-capacity // CLASSES)
    salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.ceil(F.col("length") / step).cast("int")
    ranked = cut.select("*", size.alias("_size"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)).alias("_salt"))
    # A length may hold any share of the pieces: each salt of it is ranked by itself, after the salts before.
    counts = stored(ranked.groupBy("_size", "_salt").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    before = counts.select("_size", "_salt", (F.sum("_n").over(Window.partitionBy("_size").orderBy("_salt"))
                                              - F.col("_n")).alias("_before"))
    order = Window.partitionBy("_size", "_salt").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = (ranked.withColumn("_row", F.row_number().over(order) - 1).join(before, ["_size", "_salt"])
              .withColumn("_rank", F.col("_row") + F.col("_before")))
    demand = {r[0]: r[1] for r in counts.groupBy("_size").agg(F.sum("_n")).collect()}
    slots, taken, sequence = [], Counter(), 0
    for times, pattern in cutting_plan(demand, -(-capacity // step)):
        for s, copies in pattern.items():
            slots.append((s, taken[s], taken[s] + times * copies, copies, sequence))
            taken[s] += times * copies
        sequence += times
    plan = docs.sparkSession.createDataFrame(slots, "_size int, _from long, _to long, _copies long, _first long")
    placed = (ranked.join(F.broadcast(plan), "_size").where("_rank >= _from and _rank < _to")
              .withColumn("sequence_id", F.expr("_first + (_rank - _from) div _copies")))
    inside = Window.partitionBy("sequence_id").orderBy("_size", "_rank")
    offset = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))
