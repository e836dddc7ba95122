"""SimHash near-duplicate groups by bit-sliced comparison.

Every text gets a 64-bit fingerprint: a bit is set where more than half of the
text's shingle hashes have it set. Texts whose fingerprints differ in few bits
are linked, and linked texts form a component.

Fingerprints are compared in buckets, never all with all. The 64 bits are cut
into ``SEGMENTS`` equal segments; two fingerprints within radius r agree in
all but r segments, so they meet in the bucket that leaves those segments out.
With 8 segments and radius 2 a bucket's members differ in 16 bits at most: no
bucket can hold more than 65,536 distinct fingerprints, however many documents
are copies of each other.

Inside a bucket the fingerprints lie transposed, as 64 bit planes. One step
adds a plane's differences to the distances of 64 pairs at once, in carry-save
counters that overflow beyond the radius; once every pair of a block has
overflowed, its other planes are left unread.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.columns import free_name
from skyfare.operators.graph import component_roots
from skyfare.session import stored

SEGMENTS = 8
SEED = 42
BLOCK = 512
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, width: int = 3) -> int:
    """The text's 64-bit fingerprint (unsigned); zero if it has no words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    than ``width`` words has one shingle, all of it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[width - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``; the fingerprint is a signed long with the same bits."""
    def each(batches):
        for b in batches:
            prints = np.array([fingerprint(t, width) for t in b.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    ids = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return ids.mapInArrow(each, "id long, fingerprint long")


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give positions joined by pairs (i, j) one common, smallest label."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_pairs(left: np.ndarray, planes: np.ndarray, radius: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) within ``radius`` bits of ``left[i]`` and the fingerprints behind ``planes``, j < first + i.

    ``planes`` is (64, words): bit k of 64 fingerprints per word. The counters
    start so that they overflow at radius + 1 differences.
    """
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    shape = (len(left), planes.shape[1])
    count = [np.full(shape, _FULL if start >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    earlier = np.arange(planes.shape[1] * 64) < first + np.arange(len(left))[:, None]
    over = ~np.packbits(earlier, axis=1, bitorder="little").view("<u8")
    for k in range(64):
        flip = np.where(left >> np.uint64(k) & np.uint64(1), _FULL, np.uint64(0))
        carry = planes[k] ^ flip[:, None]
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        over |= carry
        if k % 8 == 7 and (over == _FULL).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))


def local_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``prints``, the position of the first one in its component among them."""
    labels = np.arange(len(prints))
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype=np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    for at in range(0, len(prints), BLOCK):
        part = prints[at:at + BLOCK]
        for w in range(0, (at + len(part) + 63) // 64, BLOCK // 8):
            i, j = near_pairs(part, planes[:, w:w + BLOCK // 8], radius, at - 64 * w)
            if len(i):
                _merge(labels, i + at, j + 64 * w)
    return labels


def fingerprint_links(prints: DataFrame, radius: int = 2, segments: int = SEGMENTS) -> DataFrame:
    """Links ``(a, b)`` that join every two distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``fingerprint``. Inside a bucket only a spanning
    forest of the linked fingerprints is returned, one row per fingerprint at
    most: the components are those of all pairs.
    """
    width = 64 // segments
    masks = []
    for left_out in combinations(range(segments), radius):
        mask = sum(((1 << width) - 1) << (width * s) for s in range(segments) if s not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "kept")
    buckets = (prints.where("fingerprint is not null").distinct().select("fingerprint", keys)
               .repartition("choice", "kept").sortWithinPartitions("choice", "kept"))

    def each(batches):
        held = np.empty((3, 0), dtype=np.int64)
        for b in batches:
            new = np.stack([b.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
            held = np.concatenate([held, new], axis=1)
            last = np.nonzero((held[1:, 1:] != held[1:, :-1]).any(axis=0))[0]
            if len(last):  # the last bucket may go on in the next batch
                yield from links(held[:, :last[-1] + 1])
                held = held[:, last[-1] + 1:]
        if held.shape[1]:
            yield from links(held)

    def links(rows):
        edge = np.concatenate([[True], (rows[1:, 1:] != rows[1:, :-1]).any(axis=0), [True]])
        shared = ~(edge[1:] & edge[:-1])
        starts = np.nonzero(edge[:-1][shared])[0]
        values = rows[0][shared]
        at = 0
        while at < len(values):  # whole buckets, about a block of them at a time
            after = starts[np.searchsorted(starts, at + BLOCK // 2):]
            end = int(after[0]) if len(after) else len(values)
            part = np.unique(values[at:end])
            first = local_links(part.view(np.uint64), radius)
            joined = first != np.arange(len(part))
            yield pa.RecordBatch.from_arrays([pa.array(part[joined]), pa.array(part[first[joined]])], ["a", "b"])
            at = end

    return buckets.mapInArrow(each, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row: the smallest id reachable over links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows repeated under one id stay repeated; a row without id joins its
    component but never names it (a component of such rows has a null id).
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = stored(fingerprint_links(prints.select("fingerprint"), radius), "fingerprint-links")
    roots = component_roots(links, "a", "b")
    rooted = (first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                         radius: int = 2) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Rows that repeat an id count as one document. Rows without an id can't be
    told apart by it and are kept. Other columns may have any names.
    """
    found = near_duplicates(docs, id_col, text_col, width, radius)
    other, row = free_name(docs, "other_id"), free_name(docs, "row")
    extra = stored(found.where("id <> component_id").select(F.col("id").alias(other)).distinct(), "near-copies")
    kept = docs.join(extra, F.col(id_col) == F.col(other), "left_anti")
    number = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return kept.withColumn(row, number).dropDuplicates([id_col, row]).drop(row)
