"""Reading the landed Parquet tables by name from a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None,
               periods: Sequence[tuple[int, int]] | Sequence[int] | None = None) -> DataFrame:
    """Read one table; naming ``columns`` prunes the scan to them.

    ``periods`` keeps only some years, or some ``(year, quarter)`` pairs; the
    filter reaches the scan, which skips files and row groups of other periods.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if periods is not None:
        pairs = [p for p in periods if isinstance(p, tuple)]
        wanted = F.col("year").isin([p for p in periods if not isinstance(p, tuple)])
        for year in sorted({y for y, _ in pairs}):
            wanted = wanted | ((F.col("year") == year) & F.col("quarter").isin([q for y, q in pairs if y == year]))
        df = df.where(wanted)
    if columns is not None:
        df = df.select(*columns)
    return df
