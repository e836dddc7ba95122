"""Writing landed and derived tables: per-period skip, forced replacement, atomic periods.

Period outputs are Parquet folders partitioned by their period columns and
written with dynamic partition overwrite: Spark stages each partition and
moves it into place when the job commits, so a period is either wholly
replaced or left as it was, and a stopped run leaves no half-written period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on any storage that Spark reads."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def written_periods(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The distinct periods already present under ``path`` (partition columns only), or None."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).select(*keys).distinct()
    except Exception as err:  # an existing folder with no committed data files yet
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "Unable to infer schema" in str(err):
            return None
        raise


def write_periods(df: DataFrame, path: str, keys: Sequence[str], force: bool = False,
                  compression: str = "snappy") -> list[tuple]:
    """Write ``df`` partitioned by ``keys``; returns the periods written.

    Without ``force``, periods that already have output are skipped, so a
    repeated run writes nothing. With ``force``, the periods present in ``df``
    are replaced wholly; other periods stay. The list of periods (one entry
    per quarter or year, so small by construction) is decided before the
    write and becomes a plain filter on the period columns.
    """
    spark = df.sparkSession
    keys = list(keys)
    present = df.select(*keys).distinct()
    if not force:
        done = written_periods(spark, path, keys)
        if done is not None:
            present = present.join(F.broadcast(done), keys, "left_anti")
    periods = sorted((tuple(r) for r in present.collect()), key=lambda t: tuple(map(str, t)))
    if not periods:
        return []
    cond = F.lit(False)
    for values in periods:
        match = F.lit(True)
        for k, v in zip(keys, values):
            match = match & (F.col(k).isNull() if v is None else (F.col(k) == F.lit(v)))
        cond = cond | match
    # Rows of a period meet in few tasks before they are written, or every task would leave a small file in every period.
    (df.where(cond).hint("rebalance", *keys).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy(*keys)
     .parquet(path))
    return periods


def write_table(df: DataFrame, path: str, force: bool = False,
                compression: str = "zstd") -> bool:
    """Write one unpartitioned table; skipped when it already exists unless forced.

    Returns whether it was written.
    """
    spark = df.sparkSession
    if not force and path_exists(spark, path) and written_periods(spark, path, []) is not None:
        return False
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return True
