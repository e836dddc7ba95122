"""Reshaping: wide -> long and long -> wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: Sequence[str], value_cols: Sequence[str],
                    label: str, value: str) -> DataFrame:
    """Wide -> long: one row per input row and value column, values cast to text first.

    Casting to text lets columns of mixed types unpivot together; callers parse
    the text afterwards.
    """
    casted = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in value_cols])
    return casted.unpivot(list(ids), list(value_cols), label, value)


def pivot_mean(df: DataFrame, index: Sequence[str], names: str, values: str,
               keep: Sequence[str]) -> DataFrame:
    """Long -> wide over a fixed list of names; several values for one cell are averaged.

    The explicit list avoids an extra pass to find the names and makes every
    listed column exist even when a name is absent.
    """
    return df.where(F.col(names).isin(list(keep))).groupBy(*index).pivot(names, list(keep)).avg(values)


def normalize_name(name: str, style: str = "upper") -> str:
    """One header name in one of four styles.

    ``upper``: upper case; ``strip``: also trimmed; ``underscore``: also spaces
    to ``_``; ``symbols``: also ``/`` and ``-`` to ``_``.
    """
    out = name.upper()
    if style in ("strip", "underscore", "symbols"):
        out = out.strip()
    if style in ("underscore", "symbols"):
        out = out.replace(" ", "_")
    if style == "symbols":
        out = out.replace("/", "_").replace("-", "_")
    return out


def normalize_columns(df: DataFrame, style: str = "upper") -> DataFrame:
    """Rename every column to its normalized form (see ``normalize_name``)."""
    return df.select(*[F.col(f"`{c}`").alias(normalize_name(c, style)) for c in df.columns])
