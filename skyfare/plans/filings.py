"""Landing straight from fetched files: traffic and financial archives, code lookups and area workbooks.

The tables in ``skyfare.plans.landing`` come from rows that are already typed;
here the input is what was downloaded. Each job is one pass over the payloads.
Its companions in ``skyfare.plans.outputs`` write the result by period and
report what could not be used.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import round_half_even, safe_ratio
from skyfare.sources.archives import archive_table, typed, typed_rows
from skyfare.sources.workbooks import newest_table, workbook_tables

# Landed columns of segment traffic and their types, in order.
SEGMENT_FIELDS = {
    "YEAR": "smallint", "QUARTER": "tinyint", "MONTH": "tinyint",
    "ORIGIN": "string", "ORIGIN_CITY_NAME": "string", "ORIGIN_STATE_ABR": "string", "ORIGIN_WAC": "smallint",
    "DEST": "string", "DEST_CITY_NAME": "string", "DEST_STATE_ABR": "string", "DEST_WAC": "smallint",
    "AIRLINE_ID": "int", "UNIQUE_CARRIER": "string", "UNIQUE_CARRIER_NAME": "string", "CARRIER": "string",
    "CARRIER_NAME": "string", "CARRIER_GROUP_NEW": "tinyint", "AIRCRAFT_TYPE": "int", "CLASS": "string",
    "PASSENGERS": "int", "SEATS": "int", "FREIGHT": "double", "DEPARTURES_SCHEDULED": "double",
    "DEPARTURES_PERFORMED": "double", "PAYLOAD": "double", "DISTANCE": "double", "RAMP_TO_RAMP": "double",
    "AIR_TIME": "double",
}

# Columns that every financial schedule has, and each schedule's amounts.
FILING_FIELDS = {"YEAR": "smallint", "MONTH": "tinyint", "UNIQUE_CARRIER": "string", "UNIQUE_CARRIER_NAME": "string",
                 "CARRIER_GROUP_NEW": "tinyint", "REGION": "string"}
SCHEDULE_AMOUNTS = {
    "p12": ["TDOMT_COST", "TDOMT_GALLONS", "TDOMT_CPC", "TINT_COST", "TINT_GALLONS", "TINT_CPC", "SYSDOMS_COST",
            "SYSDOMS_GALLONS"],
    "p52": ["FLYING_OPS", "MAINTENANCE", "PAX_SVC", "AIRCRAFT_SVCING", "TRAFFIC_SVCING", "RESERVATIONS", "ADM_GENERAL",
            "DEPR_AMORT", "TRANSPORT_REL", "TOTAL_OP_EXP"],
    "p7": ["OP_REVENUES", "OP_EXPENSES", "NET_INCOME", "TRANS_REV_PAX", "TRANS_REV_CARGO", "LABOR", "FUEL_OIL", "MATERIALS",
           "AGENT_FEES", "LANDING_FEES", "RENTALS", "DEPR_AMORT", "OTHER", "PAX_REVENUE_MILES", "AVAIL_SEAT_MILES",
           "PAX_ENPLANED"],
    "p1": ["TOT_ASSETS", "TOT_LIABILITIES", "NET_WORTH", "CURR_ASSETS", "LONG_ASSETS", "CURR_LIABILITIES", "LONG_DEBT"],
}
FINANCIAL_FIELDS = FILING_FIELDS | {c: "double" for amounts in SCHEDULE_AMOUNTS.values() for c in amounts}
# Ratios that one schedule's rows get: name, dividend and divisor.
SCHEDULE_RATIOS = {"p12": ("FUEL_COST_PER_GAL_DOM", "TDOMT_COST", "TDOMT_GALLONS"),
                   "p7": ("CASM", "OP_EXPENSES", "AVAIL_SEAT_MILES")}

DELINEATION_COLUMNS = ["CBSA_CODE", "METROPOLITAN_DIVISION_CODE", "CSA_CODE", "CBSA_TITLE",
                       "METROPOLITAN_MICROPOLITAN_STATISTICAL_AREA", "METROPOLITAN_DIVISION_TITLE", "CSA_TITLE",
                       "COUNTY_COUNTY_EQUIVALENT", "STATE_NAME", "FIPS_STATE_CODE", "FIPS_COUNTY_CODE",
                       "CENTRAL_OUTLYING_COUNTY"]


def segment_archive_table(payloads: DataFrame) -> DataFrame:
    """The text of all segment archives, with a row for each archive that can't be used."""
    return archive_table(payloads, list(SEGMENT_FIELDS))


def land_segment_archives(table: DataFrame, classes: Sequence[str] = C.LANDING_SERVICE_CLASSES) -> DataFrame:
    """Typed segment traffic of the kept classes out of ``segment_archive_table``, with weekly frequency and load factor.

    A file without a class column keeps all its rows.
    """
    rows = typed_rows(table, SEGMENT_FIELDS, "absent")
    no_class = F.find_in_set(F.lit("CLASS"), "absent") > 0
    seats = F.when(F.col("SEATS") != 0, F.col("SEATS"))
    return (rows.where(F.col("CLASS").isin(list(classes)) | no_class).drop("absent")
            .withColumn("FREQ_WEEKLY", round_half_even(F.col("DEPARTURES_PERFORMED") / F.lit(C.WEEKS_PER_MONTH), 1))
            .withColumn("LOAD_FACTOR", round_half_even(safe_ratio("PASSENGERS", seats), 4)))


def financial_archive_table(payloads: DataFrame) -> DataFrame:
    """The text of all archives of financial schedules; which schedule follows from the path."""
    of_schedule = F.col("path").rlike(rf"^raw/financial/({'|'.join(SCHEDULE_AMOUNTS)})_.*\.zip$")
    return archive_table(payloads.where(of_schedule), list(FINANCIAL_FIELDS))


def land_financial_archives(table: DataFrame) -> DataFrame:
    """Typed filings of all schedules in one table; each row has its own schedule's amounts and ratio."""
    schedule = F.regexp_extract("path", r"^raw/financial/([^_]+)_", 1).alias("SCHEDULE")
    rows = typed_rows(table, FINANCIAL_FIELDS, "path").withColumn("SCHEDULE", schedule)
    ratios = [F.when(F.col("SCHEDULE") == s, safe_ratio(over, F.when(F.col(under) != 0, F.col(under)))).alias(name)
              for s, (name, over, under) in SCHEDULE_RATIOS.items()]
    return rows.select("SCHEDULE", *FINANCIAL_FIELDS, *ratios)


def schedule_columns(schedule: str) -> list[str]:
    """The columns of one schedule's own table."""
    ratio = [SCHEDULE_RATIOS[schedule][0]] if schedule in SCHEDULE_RATIOS else []
    return [*FILING_FIELDS, *SCHEDULE_AMOUNTS[schedule], *ratio]


def lookup_cells(text: str, missing: Sequence[str]) -> list[tuple[int, int, str, str | None]]:
    """``(row number, place, column name, value)`` of a comma or tab separated file with a header."""
    lines = io.StringIO(text, newline="")
    commas = len(next(csv.reader([text.split("\n", 1)[0].rstrip("\r")]), [])) > 1
    rows = [r for r in csv.reader(lines, delimiter="," if commas else "\t") if len(r) > 1 or "".join(r).strip()]
    if not rows:
        return []
    names = [h.strip().upper().replace(" ", "_") for h in rows[0]]
    return [(n, place, name, None if value in missing else value) for n, row in enumerate(rows[1:], start=1)
            for place, (name, value) in enumerate(zip(names, row + [""] * len(names)))]


def delimited_cells(payloads: DataFrame, encoding: str = "iso-8859-1",
                    missing: Sequence[str] = ("", "NA", "N/A", "NULL", "NaN", "nan")) -> DataFrame:
    """``(path, row_no, place, column_name, value)``: every cell of each comma or tab separated payload."""
    def each(batches):
        for b in batches:
            for path, content in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                cells = lookup_cells((content or b"").decode(encoding, "replace"), missing)
                numbers, places, names, values = zip(*cells) if cells else ([], [], [], [])
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(cells), pa.string()), pa.array(numbers, pa.int32()),
                                                  pa.array(places, pa.int32()), pa.array(names, pa.string()), pa.array(values, pa.string())],
                                                 ["path", "row_no", "place", "column_name", "value"])

    return payloads.select("path", "content").mapInArrow(each, "path string, row_no int, place int, column_name string, value string")


def land_code_lookups(payloads: DataFrame, folder: str = "lookups/") -> DataFrame:
    """``(lookup, row_no, column_name, value)``: every cell of each lookup file under ``folder``.

    A lookup is called like its file. Files are comma or tab separated and differ
    in their columns, so the common table is long; ``lookup_table`` makes one
    lookup wide again.
    """
    name = F.regexp_replace(F.regexp_extract("path", "([^/]*)$", 1), r"\.[^.]*$", "")
    return delimited_cells(payloads.where(F.col("path").startswith(folder))).select(name.alias("lookup"), "row_no", "column_name", "value")


def land_aircraft_lookup(payloads: DataFrame) -> DataFrame:
    """Aircraft types of the lookup files named for them: every row, its code as text and as number, and all further columns.

    ``aircraft_type`` is NULL where the code is not a whole number.
    """
    named = F.lower(F.regexp_extract("path", "([^/]*)$", 1))
    cells = delimited_cells(payloads.where(named.contains("aircraft") & named.rlike(r"\.(csv|tsv|txt)$")), "utf-8")
    rows = cells.groupBy("path", "row_no").agg(
        F.max(F.when(F.col("place") == 0, F.col("value"))).alias("code"),
        F.max(F.when(F.col("place") == 1, F.col("value"))).alias("description"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("place") > 1, F.struct("column_name", "value"))))).alias("more"))
    return rows.select("path", "row_no", "code", typed(F.col("code"), "int").alias("aircraft_type"), "description", "more")


def lookup_table(cells: DataFrame, lookup: str, columns: Sequence[str]) -> DataFrame:
    """One lookup of ``land_code_lookups`` as a table of its own ``columns``, one row per data row."""
    return (cells.where(F.col("lookup") == lookup).groupBy("row_no").pivot("column_name", list(columns))
            .agg(F.first("value")).drop("row_no"))


def delineation_workbooks(payloads: DataFrame) -> DataFrame:
    """All area workbooks, usable or not; error pages are smaller than any real one."""
    return workbook_tables(payloads.where(F.col("path").endswith(".xlsx")), header_row=3, min_bytes=C.MIN_WORKBOOK_BYTES)


def land_delineation(workbooks: DataFrame) -> DataFrame:
    """Which counties make up each metro area, from the newest usable workbook; footnotes are dropped."""
    rows = newest_table(workbooks)
    first = F.map_values("fields")[0]
    kept = rows.where(first.isNotNull() & ~first.startswith("Source") & ~first.startswith("Notes"))
    return kept.select(*[F.col("fields")[c].alias(c) for c in DELINEATION_COLUMNS])
