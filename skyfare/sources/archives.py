"""CSV tables inside fetched ZIP archives, whatever each file's header and dirt.

Reading happens in two steps. A task opens each archive it holds, checks all
of it, and streams the chosen member's wanted columns as text, found by the
names in the file's own header. Types are then given by Spark expressions, so
that text which does not fit its column can be counted and shown, not lost.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Text that stands for a missing value in statistics files.
MISSING_TEXT = ("", " ", "NA", "N/A", "NULL", "NaN", "nan")
#: The first member with such a name is read: any CSV file.
ANY_CSV = r"(?i)\.csv\Z"

# What zipfile raises for archives that are cut off, damaged inside, encrypted or oddly compressed.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, ValueError, OSError, RuntimeError)
WHOLE_TYPES = ("tinyint", "smallint", "int", "bigint")
WHOLE_PATTERN = r"^[+-]?\d+(\.0*)?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def open_member(content: bytes | None, member: str) -> tuple[zipfile.ZipFile | None, str | None]:
    """The archive and the name of its member to read, or ``(None, why there is none)``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except UNREADABLE:
        return None, "not_zip"
    try:
        if archive.testzip() is not None:
            return None, "damaged"
    except UNREADABLE:
        return None, "damaged"
    name = next((n for n in archive.namelist() if re.search(member, n)), None)
    return (None, "no_member") if name is None else (archive, name)


def member_columns(archive: zipfile.ZipFile, name: str, columns: Sequence[str],
                   missing: Sequence[str]) -> Iterator[tuple[int, list[pa.Array | None], str | None]]:
    """``(rows, a text array per wanted column or None if the file lacks it, problem)`` per block of a CSV member."""
    with archive.open(name) as file:
        names = next(csv.reader([file.readline().decode("utf-8-sig", "replace")]), [])
        if not file.read(1):
            return
    places: dict[str, int] = {}
    for place, title in enumerate(names):
        places.setdefault(title.strip().upper(), place)
    found = [str(places[c]) for c in columns if c in places]
    if not found:
        yield 0, [], "no_known_column"
        return
    uneven = []
    parse = pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=lambda row: uneven.append(1) or "skip")
    read = pacsv.ReadOptions(column_names=[str(k) for k in range(len(names))], skip_rows=1, block_size=8 << 20, use_threads=False)
    convert = pacsv.ConvertOptions(include_columns=found, column_types={c: pa.string() for c in found}, check_utf8=False,
                                   strings_can_be_null=True, null_values=list(missing))
    with archive.open(name) as file:
        for block in pacsv.open_csv(file, read, parse, convert):
            yield block.num_rows, [block.column(str(places[c])) if c in places else None for c in columns], None
    if uneven:
        yield 0, [], f"uneven_rows:{len(uneven)}"


def archive_table(payloads: DataFrame, columns: Sequence[str], key: str = "path", member: str = ANY_CSV,
                  missing: Sequence[str] = MISSING_TEXT) -> DataFrame:
    """``(key, problem, absent, *columns)``: all rows of each payload's chosen member, every value as text.

    ``columns`` are upper-case names; headers are matched without regard to
    case and surrounding spaces. ``absent`` lists, joined by commas, the columns
    that the file lacks. An archive that can't be used gives one row with its
    ``problem`` and no values: ``not_zip``, ``damaged``, ``no_member`` or
    ``no_known_column``. Rows with a wrong number of fields can't be bound to the
    header; a last row tells how many there were (``uneven_rows:N``).
    """
    columns = list(columns)
    schema = StructType([StructField(key, payloads.schema[key].dataType), StructField("problem", StringType()),
                         StructField("absent", StringType()), *[StructField(c, StringType()) for c in columns]])

    def rows(key_value, n, values, problem):
        absent = None if problem else ",".join(c for c, v in zip(columns, values) if v is None)
        values = [pa.nulls(n, pa.string()) if v is None else v for v in (values or [None] * len(columns))]
        return pa.RecordBatch.from_arrays([pa.repeat(key_value, n), pa.repeat(pa.scalar(problem, pa.string()), n),
                                           pa.repeat(pa.scalar(absent, pa.string()), n), *values], schema.names)

    def each(batches):
        for b in batches:
            for key_value, content in zip(b.column(0), b.column(1)):
                archive, name = open_member(content.as_py(), member)
                if archive is None:
                    yield rows(key_value, 1, None, name)
                    continue
                for n, values, problem in member_columns(archive, name, columns, missing):
                    yield rows(key_value, 1 if problem else n, values, problem)

    return payloads.select(key, "content").mapInArrow(each, schema)


def archive_problems(payloads: DataFrame, key: str = "path", member: str = ANY_CSV) -> DataFrame:
    """``(key, problem)`` for every payload; usable archives have none."""
    schema = StructType([StructField(key, payloads.schema[key].dataType), StructField("problem", StringType())])

    def each(batches):
        for b in batches:
            found = [open_member(content.as_py(), member) for content in b.column(1)]
            problems = [name if archive is None else None for archive, name in found]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(problems, pa.string())], schema.names)

    return payloads.select(key, "content").mapInArrow(each, schema)


def typed(text: Column, kind: str) -> Column:
    """``text`` as ``kind``, NULL where it does not fit. Whole-number columns take ``12`` and ``12.00``."""
    if kind == "string":
        return text
    number = F.trim(text)
    if kind in WHOLE_TYPES:
        return F.when(number.rlike(WHOLE_PATTERN), F.split_part(number, F.lit("."), F.lit(1))).try_cast(kind)
    return F.when(number.rlike(DECIMAL_PATTERN), number).try_cast(kind)


def typed_rows(table: DataFrame, fields: dict[str, str], *others: str) -> DataFrame:
    """The data rows of an ``archive_table`` with their types, after the columns ``others``."""
    return table.where("problem is null").select(*others, *[typed(F.col(c), kind).alias(c) for c, kind in fields.items()])


def unusable_archives(table: DataFrame, key: str = "path") -> DataFrame:
    """``(key, problem)`` for every archive that gave no rows, or not all of them."""
    return table.where("problem is not null").select(key, "problem")


def misfits(table: DataFrame, fields: dict[str, str], key: str = "path") -> DataFrame:
    """``(key, column, n, example)``: how many values of each file's columns do not fit their type."""
    checks = [F.when(F.col(c).isNotNull() & typed(F.col(c), kind).isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
              for c, kind in fields.items() if kind != "string"]
    return (table.where("problem is null").select(key, F.explode(F.array_compact(F.array(*checks))).alias("bad"))
            .groupBy(key, "bad.column").agg(F.count(F.lit(1)).alias("n"), F.min("bad.value").alias("example")))
