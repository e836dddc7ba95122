"""Parsers for downloaded price text files, held as ``(file_name, line_no, line)`` rows.

Lines are parsed with built-in string functions, so a file of any size is
split across tasks like any other table; no file is read whole by one worker.
Raw text files are turned into such rows with ``read_text_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.functions.columns import (DATE_PREFIX_PATTERN, INTEGER_PATTERN, parse_number,
                                       strip_space)


def read_text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw text files -> ``(file_name, line_no, line)``; line numbers start at 1 per file.

    A large file is read as several splits. Each split's rows are numbered
    inside their task; a small table of split sizes (one row per split) gives
    each split its starting line, so no task ever sees a whole file.
    """
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.regexp_replace("value", "\r$", "").alias("line")))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_id").alias("_first_id"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(blocks, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("int")
                    .alias("line_no"), "line"))


def _fields(line_col: str = "line"):
    stripped = strip_space(F.col(line_col))
    return stripped, F.split(stripped, r"\s+")


def scan_dated_series(lines: DataFrame) -> DataFrame:
    """Dated value lines -> ``(file_name, line_no, date, value)``.

    A line counts when, stripped of white space (tabs included), it starts with
    ``YYYY-MM-DD``. It is split on runs of white space. ``date`` is NULL when
    the first field is not a real calendar date; ``value`` is NULL when the
    second field is absent or not a plain number (such as ``.``). Such rows stay.
    """
    stripped, parts = _fields()
    return (lines.where(stripped.rlike(DATE_PREFIX_PATTERN))
            .select("file_name", "line_no",
                    F.try_to_date(F.get(parts, 0), "yyyy-MM-dd").alias("date"),
                    parse_number(F.get(parts, 1)).alias("value")))


def scan_period_series(lines: DataFrame) -> DataFrame:
    """Flat price-index lines -> ``(line_no, series_id, year, period, value)``.

    Skips each file's first line (the header), lines with fewer than four
    fields, and lines whose year is not an integer or whose value is not a
    number. Duplicate records are kept.
    """
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    stripped, parts = _fields()
    body = (lines.join(first, "file_name")
            .where(F.col("line_no") != F.col("_first"))
            .select("file_name", "line_no", parts.alias("_p"))
            .where(F.size("_p") >= 4))
    year_t, value_t = F.get("_p", 1), F.get("_p", 3)
    return (body.where(year_t.rlike(INTEGER_PATTERN))
            .select("file_name", "line_no",
                    strip_space(F.get("_p", 0)).alias("series_id"),
                    year_t.try_cast("int").alias("year"),
                    F.get("_p", 2).alias("period"),
                    parse_number(value_t).alias("value"))
            .where(F.col("value").isNotNull() & F.col("year").isNotNull()))


def monthly_periods(series: DataFrame, period_col: str = "period") -> DataFrame:
    """Keep monthly periods ``M01``..``M12`` and add ``month``; annual ``M13`` and others drop."""
    month = F.when(F.col(period_col).rlike(r"^M\d+$"),
                   F.substring(F.col(period_col), 2, 10).try_cast("int"))
    return (series.withColumn("month", month)
            .where(F.col("month").between(1, 12)))


def files_matching(lines: DataFrame, fragment: str) -> DataFrame:
    """Lines of the files whose name contains ``fragment``."""
    return lines.where(F.col("file_name").contains(fragment))
