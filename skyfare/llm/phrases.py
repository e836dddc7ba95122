"""Collocations from a weighted de Bruijn graph of phrases.

The nodes are phrases one word shorter than the longest phrase counted, the
edges are the longest phrases: each joins the node of its first words to the
node of its last ones. Only edges are counted in the text. Where a piece of
text ends, its last words are counted as an edge cut short. All shorter
counts follow from the flow through the graph: a node occurs as often as its
outgoing edges and the piece ends at it together, and so on down to single
words. Tasks build the graphs of their texts; Spark adds them up.

An edge that carries at least a given share of a node's flow absorbs that
node: the shorter phrase is then only a part of the longer one. Nodes with one
way in and one way out always go like this, so a fixed passage shrinks to its
longest phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.llm.words import Words, byte_kinds, row_slices
from skyfare.session import stored

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Bytes of text that one graph is built of; graphs are added up by Spark.
PART = 4 << 20
#: Bytes of text for each list that phrases are dealt into.
LIST = 6 << 20
#: Bytes of phrases that a task adds up at once.
HELD = 64 << 20


def distinct_counts(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows of equally long ``columns`` of whole numbers from 0, and how often each occurs."""
    sizes = [int(c.max()) + 1 for c in columns]
    packed, held = columns[0].astype(np.int64), sizes[0]
    known = []
    for k, (column, size) in enumerate(zip(columns[1:], sizes[1:]), start=1):
        if held * size >= 1 << 62:  # number the combinations so far anew
            values, packed = np.unique(packed, return_inverse=True)
            known.append((k, values))
            held = len(values)
        packed, held = packed * size + column, held * size
    values, counts = np.unique(packed, return_counts=True)
    out = []
    for k in range(len(columns) - 1, 0, -1):
        values, last = np.divmod(values, sizes[k])
        out.append(last)
        if known and known[-1][0] == k:
            values = known.pop()[1][values]
    return [values, *reversed(out)], counts


def graph_counts(words: Words, groups: np.ndarray, longest: int) -> list[tuple[int, list[np.ndarray], np.ndarray]]:
    """``(size, codes, counts)`` per phrase size from ``longest`` to 1: a column of groups, then one per word.

    Only edges are counted, among them those cut short where a piece ends (word
    code 0 stands for the end). Edges of one node lie next to each other, so its
    flow is a sum over neighbours.
    """
    n = len(words.codes)
    columns = [groups[words.row]]
    for k in range(longest):
        code = np.zeros(n, dtype=np.int64)
        on = words.piece[k:] == words.piece[:n - k] if k < n else np.zeros(0, dtype=bool)
        code[:len(on)] = np.where(on, words.codes[k:] + 1, 0)
        columns.append(code)
    columns, counts = distinct_counts(columns)
    out = []
    for size in range(longest, 0, -1):
        whole = columns[size] > 0
        out.append((size, [c[whole] for c in columns[:size + 1]], counts[whole]))
        columns = columns[:size]
        first = np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))
        columns, counts = [c[first] for c in columns], np.add.reduceat(counts, first)
    return out


def packed(words: Words, groups: pa.DictionaryArray, longest: int, lists: int) -> pa.RecordBatch:
    """``(list, grp, phrases, size, counts)``: the counts of ``graph_counts``, dealt into ``lists`` by a hash of the phrase.

    A phrase is in the same list whichever part it comes from. Its neighbours
    there begin like it, so the joined text, ``size`` bytes before it is
    compressed like the counts, takes far less room than rows would.
    """
    of_word = np.array([0, *(zlib.crc32(w.as_buffer()) for w in words.dictionary)], dtype=np.uint64)
    found = []
    for size, (grp, *codes), counts in graph_counts(words, groups.indices.to_numpy(), longest):
        mixed = np.zeros(len(grp), dtype=np.uint64)
        for code in codes:
            mixed = (mixed ^ of_word[code]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        parts = [words.dictionary.take(pa.array(c - 1)) for c in codes]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
        found.append((grp * lists + (mixed % np.uint64(lists)).astype(np.int64), phrase, counts))
    place = np.concatenate([f[0] for f in found])
    order = np.argsort(place, kind="stable")
    places, first = np.unique(place[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    phrases = pa.ListArray.from_arrays(offsets, pa.chunked_array([f[1] for f in found]).take(pa.array(order)).combine_chunks())
    counts = np.split(np.concatenate([f[2] for f in found])[order].astype(np.int64), first[1:])
    joined = pc.binary_join(phrases, pa.scalar("\n", pa.large_string()))
    small = [pa.array([pa.compress(x, "zstd", asbytes=True) for x in column], pa.binary())
             for column in ((t.as_buffer() for t in joined), (c.tobytes() for c in counts))]
    return pa.RecordBatch.from_arrays([pa.array(places % lists), groups.dictionary.take(pa.array(places // lists)), small[0],
                                       pc.binary_length(joined), small[1]], ["list", "grp", "phrases", "size", "counts"])


def summed(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """``(grp, phrase, n)`` out of ``packed`` lists, without phrases that occur fewer than ``least`` times; words all stay.

    All lists of a number come in ``batches``. Should their different phrases take
    more than ``HELD`` bytes, sums so far are passed on, rare ones too, and are
    to be added up again.
    """
    names = ["grp", "phrase", "n"]
    held, size, all_seen = [], 0, True

    def add_up():
        table = pa.Table.from_batches(held).group_by(names[:2], use_threads=False).aggregate([("n", "sum")])
        return table.select([*names[:2], "n_sum"]).rename_columns(names)

    for whole in batches:
        for b in row_slices(whole, 3, HELD // 12):
            texts = [pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]
            counts = b"".join([pa.decompress(c, 8 * (t.count(b"\n") + 1), "zstd", asbytes=True) for c, t in zip(b.column(4).to_pylist(), texts)])
            phrases = pc.split_pattern(pa.array(texts, pa.binary()).cast(pa.string()), "\n")
            held.append(pa.RecordBatch.from_arrays([b.column(1).take(pc.list_parent_indices(phrases)), phrases.flatten(),
                                                    pa.array(np.frombuffer(counts, dtype=np.int64))], names))
            del texts, counts, phrases
            size += held[-1].nbytes
            if size > HELD:
                table = add_up()
                held, size = table.to_batches(), table.nbytes
                if size > HELD / 2:
                    yield from held
                    held, size, all_seen = [], 0, False
    if held:
        table = add_up()
        if all_seen:
            word = pc.invert(pc.match_substring(table["phrase"], " "))
            table = table.filter(pc.or_(word, pc.greater_equal(table["n"], least)))
        held.clear()
        yield from table.to_batches()
        del table
        pa.default_memory_pool().release_unused()


def list_count(docs: DataFrame, text_col: str = "text") -> int:
    """How many lists the phrases of ``docs`` are dealt into: more text makes more lists, not longer ones.

    Counts take a few times the room of the text they are from, and a task adds up a list in memory.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // LIST)


def phrase_counts(docs: DataFrame, text_col: str = "text", group: Column | None = None, longest: int = 3,
                  least: int = 10) -> DataFrame:
    """``(grp, phrase, words, n)``: every word, and every phrase of up to ``longest`` words that occurs ``least`` times."""
    lists = list_count(docs, text_col)

    def each(batches):
        for whole in batches:
            for b in row_slices(whole, 1, PART):
                words = Words(pc.ascii_lower(b.column(1)), KINDS)
                if len(words.codes):
                    yield packed(words, b.column(0).dictionary_encode(), longest, lists)
                    del words
                    pa.default_memory_pool().release_unused()

    group = F.lit("") if group is None else group.cast("string")
    total = (docs.select(group.alias("grp"), F.col(text_col).cast("string").alias("text"))
             .mapInArrow(each, "list long, grp string, phrases binary, size long, counts binary")
             .repartition(lists, "list").mapInArrow(lambda b: summed(b, least), "grp string, phrase string, n long")
             .groupBy("grp", "phrase").agg(F.sum("n").alias("n")).withColumn("words", F.size(F.split("phrase", " "))))
    return total.where((F.col("words") == 1) | (F.col("n") >= least)).select("grp", "phrase", "words", "n")


def collocations(docs: DataFrame, text_col: str = "text", group_col: str | None = None, longest: int = 3, least: int = 10,
                 absorb: float = 0.5, top: int = 2000) -> DataFrame:
    """``(grp, rank, phrase, a, l, r, n, score)``: each group's ``top`` phrases that hold together best.

    Phrases are runs of 2 to ``longest`` words (A-Z lower-cased) inside a piece
    of text, pieces ending at punctuation and line ends. ``a`` is how often the
    phrase occurs, ``l`` and ``r`` how often the two parts of its weakest cut do,
    ``n`` the number of words of its group and ``score`` a million times
    a * a / (l * r), rounded down. A phrase is left out if a longer one that
    contains it occurs ``absorb`` times as often or more. Null and empty texts
    have no words; rows count as often as they are there, whatever their id; a
    null group is the group ``und``.
    """
    group = None if group_col is None else F.coalesce(F.col(group_col).cast("string"), F.lit("und"))
    counts = stored(phrase_counts(docs, text_col, group, longest, least), "phrase-counts")
    totals = counts.where("words = 1").groupBy("grp").agg(F.sum("n").alias("total"))
    found = counts.where((F.col("words") > 1) & (F.col("n") >= least))

    # Edges absorb the nodes they join where they carry enough of their flow.
    parts = F.split("phrase", " ")
    inner = [F.array_join(F.slice(parts, start, size), " ") for size in range(2, longest) for start in range(1, longest - size + 2)]
    inside = F.array_distinct(F.filter(F.array(*inner), lambda p: p != F.col("phrase"))) if inner else F.array().cast("array<string>")
    heaviest = (found.where("words > 2").select("grp", "n", F.explode(inside).alias("phrase"))
                .groupBy("grp", "phrase").agg(F.max("n").alias("edge")))
    left = (found.join(heaviest, ["grp", "phrase"], "left")
            .where(F.col("edge").isNull() | (F.col("edge") < absorb * F.col("n"))).drop("edge"))

    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cut = left.select("grp", "phrase", "words", F.col("n").alias("a"), cuts)
    first = F.expr("substring_index(phrase, ' ', k)")
    rest = F.expr("substring_index(phrase, ' ', k - words)")
    known = counts.select("grp", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cut = (cut.withColumn("part", first).join(known, ["grp", "part"]).withColumnRenamed("times", "l")
           .withColumn("part", rest).join(known, ["grp", "part"]).withColumnRenamed("times", "r"))
    score = F.expr("(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = (cut.withColumn("score", score).groupBy("grp", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a group first, so that no task sorts a whole group.
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = (weakest.withColumn("rank", F.row_number().over(Window.partitionBy("grp", share).orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).where(F.col("rank") <= top))
    return (best.join(F.broadcast(totals), "grp")
            .select("grp", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
