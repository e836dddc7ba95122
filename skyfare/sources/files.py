"""Raw fetched payloads held as rows ``(path, content, fetched_at, recorded)``.

Fingerprints, payload checks and change detection are built-in binary
expressions (``sha2``, ``substring``, ``hex``) evaluated inside the JVM.
Only reading inside an archive needs Python: those functions run
per payload in ``mapInPandas`` tasks, so every archive is opened by the task
that holds it and only small results (member names, counts, header fields)
come back as rows. Whole tables are read by ``skyfare.sources.archives`` and
``skyfare.sources.workbooks``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.sources.archives import UNREADABLE


def _ends_with(path: Column, suffix: str) -> Column:
    return F.lower(path).endswith(suffix)


def file_manifest(raw: DataFrame) -> DataFrame:
    """Size, full SHA-256 and SHA-256 of the first MiB of every payload."""
    content = F.col("content")
    return raw.select("path", F.octet_length(content).cast("bigint").alias("size"),
                      F.sha2(content, 256).alias("sha256"),
                      F.sha2(F.substring(content, 1, C.FIRST_MIB), 256).alias("hash_1mb"),
                      F.col("fetched_at").alias("recorded_at"))


def validate_payloads(raw: DataFrame) -> DataFrame:
    """``ok`` and ``reason`` per payload: archives must start with the ZIP magic bytes,
    workbooks must reach the minimum size; other files pass."""
    path, content = F.col("path"), F.col("content")
    is_zip = _ends_with(path, ".zip")
    is_xlsx = _ends_with(path, ".xlsx")
    magic_ok = F.upper(F.hex(F.substring(content, 1, 4))) == F.lit(C.ZIP_MAGIC_HEX)
    big_enough = F.octet_length(content) >= C.MIN_WORKBOOK_BYTES
    reason = (F.when(is_zip & ~magic_ok, F.lit("not_zip"))
              .when(is_xlsx & ~big_enough, F.lit("too_small")))
    return raw.select("path", reason.isNull().alias("ok"), reason.alias("reason"))


def accepted_payloads(raw: DataFrame) -> DataFrame:
    """Payloads that pass ``validate_payloads``; landing jobs read only these."""
    checked = validate_payloads(raw).where("ok").select("path")
    return raw.join(checked, "path", "left_semi")


def changed_files(raw: DataFrame, by: str = "sha256") -> DataFrame:
    """Files that are unrecorded (``new``) or differ from their registry entry (``changed``).

    ``by='sha256'`` compares the recorded hash (a NULL or empty hash counts as
    changed); ``by='size'`` compares the recorded byte length.
    """
    rec = F.col("recorded")
    if by == "sha256":
        stored = rec["sha256"]
        differs = stored.isNull() | (stored == "") | (stored != F.sha2(F.col("content"), 256))
    elif by == "size":
        differs = F.coalesce(rec["size"] != F.octet_length(F.col("content")).cast("bigint"),
                             F.lit(True))
    else:
        raise ValueError(f"unknown comparison {by!r}; use 'sha256' or 'size'")
    reason = F.when(rec.isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return (raw.select(F.lit(by).alias("by"), "path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---- archives -----------------------------------------------------------------------------

MEMBER_SCHEMA = "path string, member string, n_rows bigint, error string, header array<string>"


def count_data_lines(stream) -> tuple[int, list[str]]:
    """Lines after the header, trailing blank lines left out; also the header fields."""
    header = stream.readline().decode("utf-8-sig", errors="replace").rstrip("\r\n").split(",")
    ended, lines = 0, 0
    while block := stream.read(1 << 20):
        content = block.rstrip()
        if content:
            lines = ended + content.count(b"\n") + 1
        ended += block.count(b"\n")
    return lines, [field.strip() for field in header]


def _describe_archive(path: str, content: bytes) -> dict:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = next((n for n in zf.namelist() if n.lower().endswith(".csv")), None)
        if member is None:
            return {"path": path, "member": None, "n_rows": None, "error": "no_csv", "header": None}
        with zf.open(member) as fh:
            n, header = count_data_lines(fh)
    except UNREADABLE:
        return {"path": path, "member": None, "n_rows": None, "error": "not_zip", "header": None}
    return {"path": path, "member": member, "n_rows": n, "error": None, "header": header}


def _describe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [_describe_archive(p, bytes(c) if c is not None else b"")
                for p, c in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame(rows, columns=["path", "member", "n_rows", "error", "header"])


def describe_archives(raw: DataFrame) -> DataFrame:
    """Per ``.zip`` payload: chosen CSV member, its data line count and header fields.

    The member is the first entry, in archive order, whose name ends in
    ``.csv`` in any case. ``error`` is ``not_zip`` for unreadable archives and
    ``no_csv`` when no member qualifies.
    """
    zips = raw.where(F.col("path").endswith(".zip")).select("path", "content")
    return zips.mapInPandas(_describe_batches, MEMBER_SCHEMA)


def archive_members(raw: DataFrame) -> DataFrame:
    return describe_archives(raw).select("path", "member", "n_rows", "error")


def archive_headers(described: DataFrame) -> DataFrame:
    """One row per header field of each chosen member, with its 0-based position."""
    return (described.where(F.col("error").isNull())
            .select("path", F.posexplode("header").alias("position", "column"))
            .select("path", F.col("position").cast("int"), "column"))
