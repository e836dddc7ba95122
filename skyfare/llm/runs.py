"""Periodic runs of words inside texts, found by internal pattern matching.

A run is a stretch of words that repeats with some period at least twice and
that no neighbouring word continues. The search works on a suffix array of the
words. Every run contains a dyadic block (2^k words, starting at a multiple of
half its length) that occurs again one period later, with k chosen by the
period. So each block asks for its next occurrences in the window where such
periods lie: a wavelet tree over the suffix array answers which positions in
the block's suffix range come next. Occurrences closer together than the
block's length form an arithmetic progression, so its first two members and
its size give all of them, each a candidate period. Candidates are then
extended to both sides by comparing blocks of halving length.

Spark deals the texts; a task works on some megabytes of them at a time, and a
text is never split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.words import WHITE_SPACE, Words, byte_kinds, row_slices

KINDS = byte_kinds(WHITE_SPACE)
#: Bytes of text searched together.
PART = 4 << 20


class WaveletTree:
    """Counting and selecting by value inside ranges of an array of different numbers from 0."""

    def __init__(self, values: np.ndarray):
        self.bits = int(len(values)).bit_length()
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit & 1) == 0
            padded = np.zeros((len(values) // 64 + 1) * 64, dtype=bool)
            padded[:len(values)] = zero
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, int(np.count_nonzero(zero))))
            values = np.concatenate([values[zero], values[~zero]])

    @staticmethod
    def _zeros(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(words[word] & mask)

    def count_below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in ``[left, right)`` are smaller than ``limit``."""
        found = np.zeros(len(left), dtype=np.int64)
        for bit, words, before, zeros in self.levels:
            l0, r0 = self._zeros(words, before, left), self._zeros(words, before, right)
            one = (limit >> bit & 1).astype(bool)
            found += np.where(one, r0 - l0, 0)
            left, right = np.where(one, zeros + left - l0, l0), np.where(one, zeros + right - r0, r0)
        return found

    def nth(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value (from 0) in ``[left, right)``."""
        value = np.zeros(len(left), dtype=np.int64)
        for bit, words, before, zeros in self.levels:
            l0, r0 = self._zeros(words, before, left), self._zeros(words, before, right)
            one = n >= r0 - l0
            n = np.where(one, n - (r0 - l0), n)
            value |= one.astype(np.int64) << bit
            left, right = np.where(one, zeros + left - l0, l0), np.where(one, zeros + right - r0, r0)
        return value


def region(k: int) -> int:
    """The shortest stretch that surely contains a whole block of level ``k``."""
    return (1 << k) + max(1, 1 << k >> 1) - 1


class SuffixArray:
    """The sorted suffixes of ``codes``, whose last value occurs nowhere else.

    ``names[k][i]`` is the first place among the sorted suffixes of those that
    share their first 2^k codes with suffix i. ``blocks[k]`` lists the blocks of
    level k that occur more than once, with their range of suffixes.
    """

    def __init__(self, codes: np.ndarray, lowest: int):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        name = np.zeros(n, dtype=np.int64)
        self.names, self.blocks = [], []
        slots, keys = np.arange(n), codes[self.order]
        while True:
            k = len(self.names)
            first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            starts = np.flatnonzero(first)
            size = np.diff(starts)
            begin, many = np.repeat(slots[starts[:-1]], size), np.repeat(size, size)
            name[self.order[slots]] = begin
            self.names.append(name.astype(np.int32 if n < 1 << 31 else np.int64))
            again = many > 1
            slots, begin, many = slots[again], begin[again], many[again]
            at = self.order[slots]
            if k >= lowest:
                mine = at % max(1, 1 << k >> 1) == 0
                self.blocks.append((k, at[mine], begin[mine], (begin + many)[mine]))
            if not len(slots):
                return
            keys = begin * n + name[at + (1 << k)]
            sort = np.argsort(keys, kind="stable")
            keys = keys[sort]
            self.order[slots] = at[sort]

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes from ``i`` on equal those from ``j`` on, i < j."""
        i, j = i.copy(), j.copy()
        start = i.copy()
        for k in range(len(self.names) - 1, -1, -1):
            name = self.names[k]
            same = j < len(name)
            same[same] = name[i[same]] == name[j[same]]
            i[same] += 1 << k
            j[same] += 1 << k
        return i - start

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes before ``i`` equal those before ``j``, i < j."""
        i, j = i.copy(), j.copy()
        start = i.copy()
        for k in range(len(self.names) - 1, -1, -1):
            name, step = self.names[k], 1 << k
            same = i >= step
            same[same] = name[i[same] - step] == name[j[same] - step]
            i[same] -= step
            j[same] -= step
        return start - i


def periodic_runs(codes: np.ndarray, min_length: int = 12) -> np.ndarray:
    """``(start, length, period)`` rows of all runs in ``codes``, by start, then period.

    A run is at least ``min_length`` codes and two periods long. The last code
    must occur nowhere else.
    """
    lowest = max(k for k in range(max(1, min_length).bit_length()) if region(k) <= max(1, -(-min_length // 2)))
    suffixes = SuffixArray(codes, lowest)
    tree = WaveletTree(suffixes.order)
    ats, periods = [], []
    for k, at, left, right in suffixes.blocks:
        low, high = at + (1 if k == lowest else region(k)), at + region(k + 1)
        near = tree.count_below(left, right, np.minimum(high, len(codes))) > tree.count_below(left, right, np.minimum(low, len(codes)))
        at, left, right, low, high = at[near], left[near], right[near], low[near], high[near]
        while len(at):
            end = np.minimum(low + (1 << k), high)
            before = tree.count_below(left, right, np.minimum(low, len(codes)))
            count = tree.count_below(left, right, np.minimum(end, len(codes))) - before
            some = count > 0
            a, l, r, before, count = at[some], left[some], right[some], before[some], count[some]
            first = tree.nth(l, r, before)
            step = np.zeros(len(a), dtype=np.int64)
            more = count > 1
            step[more] = tree.nth(l[more], r[more], before[more] + 1) - first[more]
            # Where block and occurrences lie in one stretch of that step, it is the only new period.
            inside = count > 2
            inside[inside] = first[inside] + (1 << k) <= a[inside] + step[inside] + suffixes.common_after(a[inside], a[inside] + step[inside])
            ats.append(a[inside])
            periods.append(step[inside])
            a, first, step, count = a[~inside], first[~inside], step[~inside], count[~inside]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            ats.append(np.repeat(a, count))
            periods.append(np.repeat(first - a, count) + nth * np.repeat(step, count))
            low = end
            on = low < high
            at, left, right, low, high = at[on], left[on], right[on], low[on], high[on]
    if not ats:
        return np.empty((0, 3), dtype=np.int64)
    at, period = np.concatenate(ats), np.concatenate(periods)
    start = at - suffixes.common_before(at, at + period)
    length = at + period + suffixes.common_after(at, at + period) - start
    long = length >= np.maximum(min_length, 2 * period)
    start, length, period = start[long], length[long], period[long]
    sort = np.lexsort((period, length, start))
    rows = np.stack([start, length, period], axis=1)[sort]
    # One stretch also repeats with multiples of its period; the smallest counts.
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """``(id, runs, collapsed)`` per row of ``docs``.

    ``runs`` has the start (word number from 0), length and period of every run
    of at least ``min_length`` words, by start, then period. ``collapsed`` is the
    text with only the first period of every run, its words (separated by ASCII
    white space) joined by one space. Null and blank texts have no runs and an
    empty ``collapsed``. Rows are taken one by one, whatever their ids.
    """
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    fields = ["start", "length", "period"]

    def each(batches):
        for whole in batches:
            for b in row_slices(whole, 1, PART):
                words, n = Words(b.column(1), KINDS), b.num_rows
                place = np.arange(len(words.codes)) + words.row
                codes = np.empty(len(place) + n, dtype=np.int64)
                ends = np.searchsorted(words.row, np.arange(n), side="right")
                codes[ends + np.arange(n)] = len(words.dictionary) + np.arange(n)
                codes[place] = words.codes
                found = periodic_runs(codes, min_length)
                begins = np.concatenate([[0], ends[:-1]]) + np.arange(n)
                row = np.searchsorted(begins, found[:, 0], side="right") - 1
                change = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 0] + found[:, 1], -1)
                kept = np.cumsum(change)[place] == 0
                found[:, 0] -= begins[row]
                offsets = lambda rows: pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32())
                runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields)
                texts = pa.ListArray.from_arrays(offsets(words.row[kept]), words.dictionary.take(pa.array(words.codes[kept])))
                joined = pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(offsets(row), runs), joined],
                                                 ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(each, f"id long, runs {kind}, collapsed string")
