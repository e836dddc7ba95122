"""Yearly scheduled route networks: connected airport groups and departure-weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.graph import connected_components, pagerank

# Service class of scheduled passenger flights.
SCHEDULED_CLASS = "F"


def route_edges(segments: DataFrame) -> DataFrame:
    """One row per scheduled segment row that flew: ``(year, src, dst, departures)``."""
    return (segments.where((F.col("class") == SCHEDULED_CLASS) & (F.col("departures_performed") > 0)
                           & F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .select(F.col("year").cast("smallint").alias("year"), F.col("origin").alias("src"),
                    F.col("dest").alias("dst"), F.col("departures_performed").alias("departures")))


def airport_network_components(segments: DataFrame) -> DataFrame:
    """Per year and airport: the smallest airport code of its component and the component size."""
    edges = route_edges(segments).select("year", "src", "dst").distinct()
    cc = connected_components(edges, "year", "src", "dst")
    return cc.select("year", F.col("node").alias("airport"), "component",
                     F.col("n_nodes").cast("bigint").alias("n_airports"))


def airport_centrality(segments: DataFrame, damping: float = 0.85) -> DataFrame:
    """Per year and airport: PageRank over origin -> destination edges weighted by departures.

    Edges sum departures over all rows of a pair (NULL skipped); pairs whose
    total is 0 and self-loops are left out.
    """
    s = segments.where((F.col("class") == SCHEDULED_CLASS) & F.col("origin").isNotNull()
                       & F.col("dest").isNotNull() & (F.col("origin") != F.col("dest")))
    edges = (s.groupBy(F.col("year").cast("smallint").alias("year"), F.col("origin").alias("src"),
                       F.col("dest").alias("dst"))
             .agg(F.sum("departures_performed").alias("weight"))
             .where(F.col("weight") > 0))
    pr = pagerank(edges, "year", "src", "dst", "weight", damping=damping)
    return pr.select("year", F.col("node").alias("airport"), "rank")
