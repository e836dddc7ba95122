"""Tables read straight from fetched archives, lookup files and workbooks."""

import csv
import io
import zipfile

import pytest

from skyfare.plans import filings
from skyfare.sources import workbooks
from skyfare.sources.archives import misfits, unusable_archives


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def payloads(spark, files):
    return spark.createDataFrame([(p, bytearray(c) if c is not None else None) for p, c in files], "path string, content binary")


def plain_segments(content):
    """Rows of a segment archive as Python's own readers see them, or None if it can't be used."""
    missing = {"", " ", "NA", "N/A", "NULL", "NaN", "nan"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip():
            return None
        name = next(n for n in archive.namelist() if n.lower().endswith(".csv"))
    except (zipfile.BadZipFile, StopIteration):
        return None
    rows = list(csv.reader(io.StringIO(archive.read(name).decode("utf-8"), newline="")))
    names = [h.strip().upper() for h in rows[0]]
    out = []
    for row in rows[1:]:
        of = {n: (None if v in missing else v) for n, v in zip(names, row)}
        if "CLASS" in names and of["CLASS"] not in {"F", "G", "L", "Y", "C", "J", "K"}:
            continue
        values = []
        for column, kind in filings.SEGMENT_FIELDS.items():
            text = of.get(column)
            if text is None or kind == "string":
                values.append(text)
            elif kind == "double":
                values.append(float(text))
            else:
                values.append(int(float(text)) if float(text).is_integer() else None)
        out.append(tuple(values))
    return out


def test_segment_archives_equal_plain_readers(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/segment_archives.parquet")
    table = filings.segment_archive_table(raw)
    want = {r["path"]: plain_segments(bytes(r["content"])) for r in raw.collect()}
    landed = filings.land_segment_archives(table).select(*filings.SEGMENT_FIELDS)
    order = lambda rows: sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
    assert order(tuple(r) for r in landed.collect()) == order(r for rows in want.values() for r in rows or [])
    problems = {r["path"]: r["problem"] for r in unusable_archives(table).collect()}
    assert set(problems) == {p for p, rows in want.items() if rows is None}
    assert set(problems.values()) == {"not_zip", "damaged", "no_member"}


def test_headers_quotes_and_misfits(spark):
    # Made-up files: other header case and order, quotes, a fraction in a whole-number column, no class column.
    one = zipped(("readme.txt", "x"), ("A.CSV", ' seats,Origin_City_Name,CLASS,passengers,other\r\n100.00,"Town, ""Old""",F,12.5,1\r\n7,b,Z,1,1\r\n'))
    two = zipped(("b.csv", "YEAR,SEATS,PASSENGERS,DEPARTURES_PERFORMED\n2020,0,5,13\n2020,10,5, 13 \n"), ("c.csv", "YEAR\n1\n"))
    empty = zipped(("d.csv", "YEAR,SEATS\n"))
    uneven = zipped(("e.csv", "YEAR,SEATS\n2021,5\n2021\n2021,6\n"))
    table = filings.segment_archive_table(payloads(spark, [("one", one), ("two", two), ("empty", empty), ("uneven", uneven), ("null", None)]))
    rows = {tuple(r) for r in filings.land_segment_archives(table)
            .select("YEAR", "SEATS", "ORIGIN_CITY_NAME", "PASSENGERS", "FREQ_WEEKLY", "LOAD_FACTOR").collect()}
    assert rows == {(None, 100, 'Town, "Old"', None, None, None), (2020, 0, None, 5, 3.0, None), (2020, 10, None, 5, 3.0, 0.5),
                    (2021, 5, None, None, None, None), (2021, 6, None, None, None, None)}
    assert [tuple(r) for r in misfits(table, filings.SEGMENT_FIELDS).collect()] == [("one", "PASSENGERS", 1, "12.5")]
    assert {tuple(r) for r in unusable_archives(table).collect()} == {("null", "not_zip"), ("uneven", "uneven_rows:1")}


def test_financial_schedules(spark):
    # Made-up filings: each schedule has its own columns and ratio.
    fuel = zipped(("f.csv", "YEAR,MONTH,TDOMT_COST,TDOMT_GALLONS,OP_EXPENSES\n2020,1,10,4,1\n2020,2,10,0,1\n2020,3,\"1,250\",5,1\n"))
    income = zipped(("i.csv", "YEAR,OP_EXPENSES,AVAIL_SEAT_MILES\n2020,-6,3\n"))
    files = [("raw/financial/p12_2020.zip", fuel), ("raw/financial/p7_2020.zip", income), ("raw/financial/p77_2020.zip", income),
             ("raw/traffic/p7_2020.zip", income)]
    table = filings.financial_archive_table(payloads(spark, files))
    rows = [tuple(r) for r in filings.land_financial_archives(table).orderBy("SCHEDULE", "MONTH")
            .select("SCHEDULE", "MONTH", "TDOMT_COST", "FUEL_COST_PER_GAL_DOM", "CASM").collect()]
    assert rows == [("p12", 1, 10.0, 2.5, None), ("p12", 2, 10.0, None, None), ("p12", 3, None, None, None), ("p7", None, None, None, -2.0)]
    assert filings.schedule_columns("p12")[-1] == "FUEL_COST_PER_GAL_DOM" and "CASM" in filings.schedule_columns("p7")


def test_lookups_keep_every_cell(spark):
    # Made-up lookups: tabs where commas don't split the header, quotes, a repeated row, codes that look like missing text.
    files = [("lookups/airport.csv", 'Code,"Air port"\r\n007," Old, Town"\r\n007," Old, Town"\r\nNA,\r\n\r\n'.encode()),
             ("lookups/state.csv", "Code\tName\tZone\nA\tCôte\t1\n".encode("iso-8859-1")), ("other/x.csv", b"A,B\n1,2\n")]
    cells = filings.land_code_lookups(payloads(spark, files))
    got = sorted((tuple(r) for r in cells.collect()), key=str)
    airport = [(n, c, v) for lookup, n, c, v in got if lookup == "airport"]
    assert sorted(airport, key=str) == [(1, "AIR_PORT", " Old, Town"), (1, "CODE", "007"), (2, "AIR_PORT", " Old, Town"), (2, "CODE", "007"),
                                        (3, "AIR_PORT", None), (3, "CODE", None)]
    assert [tuple(r) for r in filings.lookup_table(cells, "state", ["CODE", "NAME", "ZONE"]).collect()] == [("A", "Côte", "1")]
    assert {r["lookup"] for r in cells.collect()} == {"airport", "state"}


def test_lookups_of_real_files(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/code_files.parquet")
    got = {}
    for r in filings.land_code_lookups(raw).collect():
        got.setdefault(r["lookup"], {}).setdefault(r["row_no"], {})[r["column_name"]] = r["value"]
    for r in raw.where("path like 'lookups/%'").collect():
        text = bytes(r["content"]).decode("iso-8859-1")
        commas = len(next(csv.reader([text.splitlines()[0]]))) > 1
        rows = [x for x in csv.reader(io.StringIO(text, newline=""), delimiter="," if commas else "\t") if x]
        names = [h.strip().upper().replace(" ", "_") for h in rows[0]]
        want = [{n: None if v in ("", "NA", "N/A", "NULL", "NaN", "nan") else v for n, v in zip(names, x)} for x in rows[1:]]
        found = got[r["path"].split("/")[-1].rsplit(".", 1)[0]]
        assert [found[k] for k in sorted(found)] == want


SHEETS = {
    "xl/workbook.xml": '<workbook xmlns="{m}" xmlns:r="{r}"><sheets><sheet name="Areas" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                  '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
    "xl/sharedStrings.xml": '<sst xmlns="{m}"><si><t>CBSA Code</t></si><si><r><t>Côte </t></r><r><t>d</t></r><rPh><t>no</t></rPh></si></sst>',
    "xl/worksheets/sheet1.xml": '<worksheet xmlns="{m}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
    "xl/worksheets/sheet2.xml": '<worksheet xmlns="{m}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row>'
                                '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="inlineStr"><is><t>State/County-Name</t></is></c></row>'
                                '<row r="5"><c r="A5"><v>10180.0</v></c><c r="C5" t="s"><v>1</v></c></row>'
                                '<row r="6"><c r="C6" t="str"><v>x</v></c></row></sheetData></worksheet>',
}


def workbook():
    names = {"m": workbooks.MAIN.strip("{}"), "r": workbooks.REL.strip("{}")}
    return zipped(*((name, text.format(**names)) for name, text in SHEETS.items()))


def test_workbook_cells(spark):
    assert workbooks.sheet_rows(workbook(), "Notes") == [(1, ["9"])]
    raw = payloads(spark, [("2020.xlsx", workbook()), ("2021.xlsx", b"PK broken"), ("2019.xlsx", workbook()), ("2022.xlsx", b"")])
    tables = workbooks.workbook_tables(raw, header_row=3)
    assert {r["path"]: r["problem"] for r in tables.collect()} == {"2019.xlsx": None, "2020.xlsx": None, "2021.xlsx": "not_workbook",
                                                                   "2022.xlsx": "not_workbook"}
    newest = [(r["path"], r["fields"]) for r in workbooks.newest_table(tables).collect()]
    assert newest == [("2020.xlsx", {"CBSA_CODE": "10180", "STATE_COUNTY_NAME": "Côte d"}),
                      ("2020.xlsx", {"CBSA_CODE": None, "STATE_COUNTY_NAME": "x"})]
    with pytest.raises(ValueError):
        workbooks.sheet_rows(workbook(), "Missing")


def test_delineation_of_the_newest_usable_workbook(spark, sf001):
    books = filings.delineation_workbooks(spark.read.parquet(f"{sf001}/code_files.parquet"))
    problems = {r["path"]: r["problem"] for r in books.select("path", "problem").collect()}
    rows = filings.land_delineation(books).collect()
    assert sorted(problems.values(), key=str) == [None, None, "too_small"] and len(rows) > 100
    assert all(r["CBSA_CODE"] and not r["CBSA_CODE"].startswith(("Source", "Notes")) for r in rows)
    assert {len(r["FIPS_STATE_CODE"]) for r in rows if r["FIPS_STATE_CODE"]} <= {1, 2}
