"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

An item's MinHash sketch is its smallest shingle hashes, those that the fewest
items share first: a passage that many items quote tells little. A document that holds
the share ``containment`` of an item's n shingles lacks at most
``(1 - containment) * n`` of them, so it must hold one of the sketch's hashes
if the sketch is one longer than that. Items are partitioned by size (powers of
two), and a partition's sketches have the length that its largest size needs:
the search misses nothing. A document of any length is probed with all of its
shingles; each pair that is found is then verified by counting the shingles themselves.

Everything is DataFrame expressions; no document is compared with an item it
shares no sketch hash with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.columns import free_name
from skyfare.session import stored

#: Rows of item hashes that every executor may hold; a larger benchmark is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
SPACELESS = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def word_array(text: Column) -> Column:
    """Lower-case words: runs of letters and digits, whatever stands between them.

    A character of a script without spaces is a word of its own.
    """
    spaced = F.regexp_replace(F.lower(text.cast("string")), SPACELESS, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, width: int, join) -> Column:
    """``join`` over every ``width`` neighbouring words of the array column ``words``; none in a shorter text."""
    starts = F.expr(f"slice({words}, 1, greatest(size({words}) - {width - 1}, 0))")
    return F.transform(starts, lambda w, i: join(w, *(F.get(F.col(words), i + k) for k in range(1, width))))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                    containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, shared_shingles, item_shingles, containment)`` for every document that holds an item.

    Shingles count once per item. Rows that repeat an id are parts of one text.
    Rows with a null id or text, and items of fewer than ``width`` words, take
    no part.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), word_array(F.col(text_col)).alias("words"))
    known = items.where(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).alias("item_id"), word_array(F.col(item_text_col)).alias("words"))
    spaced = lambda *w: F.concat_ws(" ", *w)
    known = known.select("item_id", F.explode(_shingles("words", width, spaced)).alias("shingle")).distinct()
    sizes = known.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    shared = known.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    known = stored(known.join(sizes, "item_id").join(shared, "shingle"), "benchmark-shingles")

    # The sketch length of an item's size partition: the shingles its largest item may lack, and one more.
    largest = F.pow(F.lit(2), F.ceil(F.log2("item_shingles")))
    length = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    sketches = (known.select("item_id", "item_shingles", "items", F.split("shingle", " ").alias("w"))
                .select("item_id", "item_shingles", "items", F.xxhash64(*(F.col("w")[k] for k in range(width))).alias("h"))
                .groupBy("item_id", "item_shingles").agg(F.array_sort(F.collect_set(F.struct("items", "h"))).alias("hashes"))
                .select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("s")).select("item_id", "s.h"))
    sketches = _small(stored(sketches, "benchmark-sketches"))
    found = (texts.select("doc_id", F.explode(_shingles("words", width, F.xxhash64)).alias("h"))
             .join(sketches, "h").select("doc_id", "item_id").distinct())
    found = stored(found, "benchmark-candidates")

    # Both sides by document and shingle: a document meets only the items it was found with.
    wanted = found.join(_small(known.select("item_id", "shingle", "item_shingles")), "item_id")
    held = (texts.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", F.explode(F.array_distinct(_shingles("words", width, spaced))).alias("shingle"))
            .join(_small(known.select("shingle").distinct()), "shingle", "left_semi").distinct()
            .join(wanted, ["doc_id", "shingle"]).groupBy("doc_id", "item_id", "item_shingles")
            .agg(F.count(F.lit(1)).alias("shared_shingles")))
    return (held.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
            .where(F.col("containment") >= containment)
            .select("doc_id", "item_id", "shared_shingles", "item_shingles", "containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an id or a text are kept.

    Other columns may have any names.
    """
    name = free_name(docs, "found_id")
    found = contained_items(docs, items, id_col, **options).select(F.col("doc_id").alias(name)).distinct()
    found = stored(found, "contaminated")
    return docs.join(found, F.col(id_col) == F.col(name), "left_anti")
