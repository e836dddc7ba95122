"""Route-network measures computed as iterative joins and aggregations.

The algorithms keep one row per (year, airport) and one per (year, edge) and
run every year of the network in the same jobs. Each round reads the previous
round's result several times, so without a cut the plan would grow
geometrically. Every round is therefore written as a Parquet table under the
session's shared checkpoint folder and read back: the next round starts from
a plain scan, with no lineage, statistics or constraints of earlier rounds
(a checkpointed Dataset keeps its origin plan's constraints, which grow round
after round). The round's result carries each node's previous value, so the
convergence test is a cheap scan, and a lost executor recomputes at most one
round. Round tables are removed once the next round has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.session import scratch_path


class _Rounds:
    """Round tables of one run under the shared checkpoint folder; each is written once."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = scratch_path(spark, name)
        self.made: list[str] = []
        self.count = 0

    def cut(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/t{self.count:04d}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        self.made.append(path)
        return self.spark.read.parquet(path)

    def drop_before(self, keep: int) -> None:
        """Remove this run's round tables except the newest ``keep`` ones."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        old, self.made = self.made[:-keep], self.made[-keep:]
        for path in old:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list; nodes of a component share a root.

    Randomised contraction: each round every node merges into the neighbour
    with the smallest hash under that round's seed, edges are redrawn between
    the merged nodes, and edges inside one node vanish. The number of nodes
    falls by a constant factor per round whatever the graph's diameter, and the
    rounds end when no edge is left. A node with very many neighbours is safe:
    its minimum is combined map-side and its joins have one row per node on
    the other side, which adaptive execution splits. Rows with a null end are
    ignored; a node whose only edges lead to itself is its own root. The root
    is some node of the component, not the smallest.
    """
    rounds = _Rounds(edges.sparkSession, "components")
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    loops = e.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    e = rounds.cut(e.where("a <> b").unionByName(e.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .distinct())
    merged = []
    while not e.isEmpty():
        seed = F.lit(len(merged))
        best = e.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("n"))).alias("m"))
        own = F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("n"))
        step = rounds.cut(best.select(F.col("a").alias("node"), F.least("m", own)["n"].alias("root")))
        merged.append(step)
        e = rounds.cut(e.join(step.select(F.col("node").alias("a"), F.col("root").alias("_ra")), "a")
                       .join(step.select(F.col("node").alias("b"), F.col("root").alias("_rb")), "b")
                       .where("_ra <> _rb").select(F.col("_ra").alias("a"), F.col("_rb").alias("b")).distinct())
    roots = None
    for step in reversed(merged):
        if roots is not None:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("_final"))
            step = step.join(later, "root", "left").select("node", F.coalesce("_final", "root").alias("root"))
        roots = rounds.cut(step) if len(merged) > 1 else step
    if roots is None:
        return loops.distinct()
    alone = loops.distinct().join(roots.select("node"), "node", "left_anti")
    return roots.unionByName(alone)


def connected_components(edges: DataFrame, group: str = "year", src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id (text order) of its undirected component.

    Every group's network is contracted in the same jobs (see
    :func:`component_roots`), until no edge is left.

    Returns ``(group, node, component, n_nodes)``.
    """
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    e = e.select(*(F.struct(F.col(group).alias("g"), F.col(c).alias("n")).alias(k) for c, k in ((src, "src"), (dst, "dst"))))
    roots = component_roots(e)
    named = roots.groupBy("root").agg(F.min(F.col("node.n")).alias("component"), F.count(F.lit(1)).alias("n_nodes"))
    return (roots.join(named, "root")
            .select(F.col("node.g").alias(group), F.col("node.n").alias("node"), "component", "n_nodes"))


def pagerank(edges: DataFrame, group: str = "year", src: str = "src", dst: str = "dst",
             weight: str = "weight", damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank per group; ranks of a group sum to 1.

    A node passes ``damping`` of its rank to its out-neighbours in proportion
    to edge weight; nodes without out-edges spread theirs evenly over all nodes
    of the group; every node also receives ``(1 - damping) / N``. Rounds stop
    when no rank moves by more than ``tol`` relative to its value; each round
    shrinks the distance to the fixed point by ``damping``, so they do stop.
    ``group`` is a calendar period: its one-row-per-period totals are broadcast.

    Returns ``(group, node, rank)``.
    """
    e = (edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b"),
                      F.col(weight).cast("double").alias("w"))
         .where(F.col("w") > 0))
    fixed = _Rounds(edges.sparkSession, "pagerank-input")
    rounds = _Rounds(edges.sparkSession, "pagerank-rounds")
    out_w = e.groupBy("g", "a").agg(F.sum("w").alias("_out"))
    probs = fixed.cut(e.join(out_w, ["g", "a"]).select("g", "a", "b", (F.col("w") / F.col("_out")).alias("p")))
    nodes = (e.select("g", F.col("a").alias("node")).unionByName(e.select("g", F.col("b").alias("node")))
             .distinct())
    has_out = out_w.select("g", F.col("a").alias("node"), F.lit(False).alias("_dangling"))
    nodes = (nodes.join(has_out, ["g", "node"], "left")
             .select("g", "node", F.coalesce("_dangling", F.lit(True)).alias("dangling")))
    sizes = nodes.groupBy("g").agg(F.count(F.lit(1)).cast("double").alias("n"))
    nodes = fixed.cut(nodes.join(F.broadcast(sizes), "g"))
    ranks = rounds.cut(nodes.select("g", "node", (F.lit(1.0) / F.col("n")).alias("rank")))
    moved = 1
    while moved:
        sent = (probs.join(ranks.select("g", F.col("node").alias("a"), "rank"), ["g", "a"])
                .groupBy("g", F.col("b").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("_in")))
        spread = (ranks.join(nodes.where("dangling").select("g", "node"), ["g", "node"])
                  .groupBy("g").agg(F.sum("rank").alias("_dang")))
        new = (nodes.join(sent, ["g", "node"], "left").join(F.broadcast(spread), "g", "left")
               .join(ranks.select("g", "node", F.col("rank").alias("_old")), ["g", "node"])
               .select("g", "node",
                       ((F.lit(1.0 - damping) / F.col("n"))
                        + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                            + F.coalesce("_dang", F.lit(0.0)) / F.col("n")))
                       .alias("rank"), "_old"))
        new = rounds.cut(new)
        rounds.drop_before(keep=1)
        moved = (new.where(F.abs(F.col("rank") - F.col("_old")) > F.lit(tol) * F.col("_old"))
                 .limit(1).count())
        ranks = new.drop("_old")
    return ranks.select(F.col("g").alias(group), "node", "rank")
