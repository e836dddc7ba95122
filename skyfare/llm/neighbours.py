"""Approximate nearest neighbours by cosine: NN-descent builds a graph, queries search it greedily.

NN-descent starts from the best partners inside small blocks of near vectors.
In each round every node's neighbours, and those it is a neighbour of, meet (a
Spark join brings their vectors): each pair of them is a neighbour of a
neighbour, and the best pairs replace worse edges, until few edges change.

A graph spans one shard of at most about ``SHARD`` vectors, so that a search
holds its shard in memory; every query searches every shard, in blocks. It
starts from nodes that all others are linked to, so that no group of vectors is
out of reach, and always expands the best node it has not expanded, until all of
its ``beam`` best are expanded. What the shards find is then ranked by the exact
cosine of the original vectors.

Equal vectors are one node, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.session import stored

SHARD = 16_384
#: Vectors of a block whose pairs are all compared at first.
BLOCK = 64
#: Ways of cutting a shard into blocks.
DEALS = 24
#: Queries that one task searches a shard for, and how many of them at once.
QUERIES = 16_384
TOGETHER = 1024
#: The graph is done when a round replaces a smaller share of its edges.
CHANGED = 0.1


def _unit(vectors: list) -> np.ndarray:
    v = np.array(vectors, dtype=np.float64)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _best(rows: DataFrame, node: str, most: int) -> DataFrame:
    """The ``most`` rows of highest ``sim`` per node."""
    order = Window.partitionBy(node).orderBy(F.desc("sim"), "other")
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def _partners(ids: np.ndarray, half: list[bytes], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, other and similarity of each row's ``most`` best partners among the others."""
    v = np.frombuffer(b"".join(half), dtype=np.float16).reshape(len(ids), -1).astype(np.float32)
    sim = v @ v.T
    sim[ids[:, None] == ids] = -2
    k = min(most, len(ids) - 1)
    near = np.argpartition(-sim, k - 1, axis=1)[:, :k]
    return np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(sim, near, axis=1).ravel()


def _edges(parts: list) -> pa.RecordBatch:
    columns = [np.concatenate([p[k] for p in parts]) if parts else np.array([]) for k in range(3)]
    types = [pa.int64(), pa.int64(), pa.float32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["node", "other", "sim"])


def near_blocks(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Positions of ``vectors`` in blocks of at most ``BLOCK``, halved again and again between two of their own."""
    blocks, rest = [], [np.arange(len(vectors))]
    while rest:
        part = rest.pop()
        if len(part) <= BLOCK:
            blocks.append(part)
            continue
        a, b = rng.choice(part, 2, replace=False)
        part = part[np.argsort(vectors[part] @ (vectors[a] - vectors[b]), kind="stable")]
        rest += [part[:len(part) // 2], part[len(part) // 2:]]
    return blocks


def block_partners(vectors: np.ndarray, most: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Positions and similarities of each vector's ``most`` best partners in ``DEALS`` cuts into blocks; -2 where there are less."""
    n = len(vectors)
    other, sim = np.full((n, most), -1), np.full((n, most), -2, dtype=np.float32)
    for _ in range(DEALS):
        met, near = np.full((n, most), -1), np.full((n, most), -2, dtype=np.float32)
        for part in near_blocks(vectors, rng):
            k = min(most, len(part) - 1)
            if k:
                alike = vectors[part] @ vectors[part].T
                np.fill_diagonal(alike, -2)
                best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
                met[part, :k], near[part, :k] = part[best], np.take_along_axis(alike, best, axis=1)
        other, sim = np.concatenate([other, met], axis=1), np.concatenate([sim, near], axis=1)
        order = np.argsort(other, axis=1)
        other, sim = np.take_along_axis(other, order, axis=1), np.take_along_axis(sim, order, axis=1)
        sim[:, 1:][other[:, 1:] == other[:, :-1]] = -2
        best = np.argpartition(-sim, most - 1, axis=1)[:, :most]
        other, sim = np.take_along_axis(other, best, axis=1), np.take_along_axis(sim, best, axis=1)
    return other, sim


def _first_edges(nodes: DataFrame, most: int) -> DataFrame:
    """``(node, other, sim)``: each node's best partners within its blocks."""
    def each(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        ids = shard["node"].to_numpy()
        v = np.frombuffer(b"".join(shard["half"].to_pylist()), dtype=np.float16).reshape(len(ids), -1).astype(np.float32)
        other, sim = block_partners(v, most, np.random.default_rng(5))
        node, place = np.nonzero(sim > -2)
        return pa.Table.from_batches([_edges([(ids[node], ids[other[node, place]], sim[node, place])])])

    return (nodes.select("shard", "node", "half").groupBy("shard")
            .applyInArrow(each, "node long, other long, sim float"))


def _local_join(rows: DataFrame, most: int) -> DataFrame:
    """``(node, other, sim)``: each node's ``most`` best partners among the rows that share its ``pivot``."""
    def each(batches):
        held = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out, size = [], 0
        for _, group in groupby(held, key=lambda r: r[0]):
            _, ids, half = zip(*group)
            if len(ids) > 1:
                out.append(_partners(np.array(ids), half, most))
                size += len(out[-1][0])
            if size > 100_000:
                yield _edges(out)
                out, size = [], 0
        yield _edges(out)

    return (rows.select("pivot", "node", "half").repartition("pivot").sortWithinPartitions("pivot", "node")
            .mapInArrow(each, "node long, other long, sim float"))


def neighbour_graph(nodes: DataFrame, degree: int = 20) -> DataFrame:
    """``(node, other, sim)``, the ``degree`` best edges found per node by NN-descent.

    ``nodes`` holds shard, node and the unit vector as half-precision bytes; edges stay inside a shard.
    """
    graph = stored(_first_edges(nodes, degree), "neighbours")
    changed = 1.0
    while changed > CHANGED:
        # Nodes that very many others point to take part with a sample of those.
        back = graph.select(F.col("other").alias("pivot"), "node", F.xxhash64("node", "other").alias("_o"))
        back = (back.withColumn("_rank", F.row_number().over(Window.partitionBy("pivot").orderBy("_o")))
                .where(F.col("_rank") <= degree).select("pivot", "node"))
        meet = graph.select(F.col("node").alias("pivot"), F.col("other").alias("node")).union(back).distinct()
        found = _local_join(meet.join(nodes.select("node", "half"), "node"), 8).withColumn("new", F.lit(1))
        both = (graph.select("node", "other", "sim", F.lit(0).alias("new")).unionByName(found)
                .groupBy("node", "other").agg(F.max("sim").alias("sim"), F.min("new").alias("new")))
        graph = stored(_best(both, "node", degree), "neighbours")
        changed = graph.agg(F.avg("new")).first()[0] or 0.0
    return graph.select("node", "other", "sim")


def entry_nodes(edges: np.ndarray) -> np.ndarray:
    """Positions of nodes such that every other node is linked from one of them; ``edges`` is padded with -1."""
    reached = np.zeros(len(edges) + 1, dtype=bool)  # the last place takes the padding
    chosen = []
    for node in np.random.default_rng(5).permutation(len(edges)).tolist():
        if not reached[node]:
            chosen.append(node)
            reached[node] = True
            reached[edges[node]] = True
    return np.array(chosen, dtype=np.int64)


def greedy_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray, start: np.ndarray, most: int,
                  beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and similarities of the ``most`` best ``vectors`` found for each query; -3 where there are no more.

    ``edges`` is (vectors + 1, degree), padded with -1 and ending in a row of padding. All
    nodes in ``start`` are compared with each query; the search goes on from the best of them.
    """
    n, count = len(vectors), len(queries)
    rows = np.arange(count)[:, None]
    sim = queries @ vectors[start].T
    best = np.argpartition(-sim, min(beam, len(start)) - 1, axis=1)[:, :beam]
    pool, sim = start[best], np.take_along_axis(sim, best, axis=1)
    seen = np.zeros((count, n + 1), dtype=bool)
    seen[:, start] = seen[:, n] = True
    open_ = np.ones_like(pool, dtype=bool)
    while open_.any():
        best = np.argpartition(-np.where(open_, sim, -3), min(4, pool.shape[1]) - 1, axis=1)[:, :4]  # a few expansions at once
        expand = np.where(np.take_along_axis(open_, best, axis=1), np.take_along_axis(pool, best, axis=1), n)
        np.put_along_axis(open_, best, False, axis=1)
        near = np.sort(edges[expand].reshape(count, -1), axis=1)
        near = np.where(near < 0, n, near)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        fresh = ~seen[rows, near]
        seen[rows, near] = True
        new_sim = np.full(near.shape, -3, dtype=np.float32)
        q, k = np.nonzero(fresh)
        new_sim[q, k] = np.einsum("ij,ij->i", queries[q], vectors[near[q, k]])
        pool, sim = np.concatenate([pool, near], axis=1), np.concatenate([sim, new_sim], axis=1)
        open_ = np.concatenate([open_, fresh], axis=1)
        keep = np.argpartition(-sim, min(beam, pool.shape[1]) - 1, axis=1)[:, :beam]
        pool, sim, open_ = (np.take_along_axis(x, keep, axis=1) for x in (pool, sim, open_))
    order = np.argsort(-sim, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(pool, order, axis=1), np.take_along_axis(sim, order, axis=1)


def nearest_neighbours(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding",
                       most: int = 5, degree: int = 20, beam: int = 384) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` nearest rows found for each row where ``is_query`` holds.

    The score is the cosine in double precision; ties go to the smaller id, and
    a row is never its own neighbour. Vectors that are null, zero or hold null
    or non-finite values take no part, nor do rows without id. Rows that repeat
    an id count once. All vectors need one length.
    """
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = (vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), v.alias("v"),
                                                              is_query.alias("q"))
              .withColumn("length", length).where("length > 0 and length < double('Infinity') and not isnan(length)"))
    usable = stored(usable.dropDuplicates(["id"]).withColumn("h", F.xxhash64("v")), "vectors")
    checked = 4 * most + 2
    copies = Window.partitionBy("h", "v").orderBy("id")
    # One more copy than are asked for, as a query may be one of them.
    copies = (usable.select("h", "v", "id", F.row_number().over(copies).alias("_rank")).where(F.col("_rank") <= most + 1)
              .groupBy("h", "v").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids")))
    copies = stored(copies, "distinct-vectors")
    shards = -(-max(copies.count(), 1) // SHARD)

    def units(batches):
        for b in batches:
            unit = _unit(b.column(2).to_pylist()) if b.num_rows else np.zeros((0, 0))
            columns = [pa.array([u.tobytes() for u in unit.astype(t)], pa.binary()) for t in (np.float16, np.float32)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *columns], ["shard", "node", "half", "unit"])

    shard = F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard")
    nodes = stored(copies.select(shard, "node", "v").mapInArrow(units, "shard long, node long, half binary, unit binary"), "units")
    graph = neighbour_graph(nodes, degree)
    # Searches also follow edges backwards, as far as the other end keeps them among its best.
    links = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "sim"))
    links = _best(links.distinct(), "node", 2 * degree).groupBy("node").agg(F.collect_list("other").alias("others"))

    asked = usable.where("q").select("id", "v")
    blocks = -(-max(asked.count(), 1) // QUERIES)
    to_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    index = nodes.join(links, "node", "left").select("shard", "node", "unit", "others", to_blocks)
    asked = asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v",
                         F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_s"))
    asked = asked.select(F.col("_s").cast("long").alias("shard"), "block", "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.array([], dtype=np.int64), np.array([], dtype=np.int64), np.array([], dtype=np.float32)]
        if left.num_rows and right.num_rows:
            ids = left["node"].to_numpy()
            place = {i: k for k, i in enumerate(ids.tolist())}
            unit = np.frombuffer(b"".join(left["unit"].to_pylist()), dtype=np.float32).reshape(len(ids), -1)
            edges = np.full((len(ids) + 1, 2 * degree), -1)
            for k, others in enumerate(left["others"].to_pylist()):
                edges[k, :len(others or [])] = [place[o] for o in others or []]
            start = entry_nodes(edges[:-1])
            parts = []
            for at in range(0, right.num_rows, TOGETHER):
                some = right.slice(at, TOGETHER)
                near, sim = greedy_search(_unit(some["v"].to_pylist()).astype(np.float32), unit, edges, start, checked, beam)
                asked, place = np.nonzero(sim > -3)
                parts.append((some["id"].to_numpy()[asked], ids[near[asked, place]], sim[asked, place]))
            found = [np.concatenate(c) for c in zip(*parts)]
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float32())],
                        ["id", "other", "sim"])

    near = (index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInArrow(search, "id long, other long, sim float"))
    near = _best(near, "id", checked).select(F.col("id").alias("query_id"), F.col("other").alias("node"))
    size = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    asked = usable.where("q").select(F.col("id").alias("query_id"), F.col("v").alias("qv"), F.col("length").alias("_ql"))
    dot = F.aggregate(F.zip_with("v", "qv", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    exact = (near.join(asked, "query_id").join(copies.select("node", "v", "ids"), "node")
             .select("query_id", (dot / (size * F.col("_ql"))).alias("score"), F.explode("ids").alias("vec_id"))
             .where("query_id <> vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
