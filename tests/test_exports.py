"""Export folders (CSV and spreadsheet workbooks) decode to text tables with load-order tags."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from blockwatch.operators.events import dedup_calls
from blockwatch.sources.exports import read_exports, workbook_rows

SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>FullAddress2</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>46090.88542</v></c><c r="C2" t="inlineStr"><is><t>125 Oak Street</t></is></c></row>
<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3" t="inlineStr"><is><t>N/A</t></is></c></row>
</sheetData></worksheet>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>ReportNumberNew</t></si><si><t>Time of Call</t></si><si><t>26-000101</t></si><si><t>26-000102</t></si></sst>"""


def make_workbook(path):
    # A made-up two-row workbook for the test, written with the standard library.
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
        z.writestr("xl/sharedStrings.xml", SHARED)


def test_workbook_rows_reads_shared_and_inline_strings(tmp_path):
    p = tmp_path / "book.xlsx"
    make_workbook(p)
    rows = workbook_rows(p.read_bytes())
    assert rows[0] == ["ReportNumberNew", "Time of Call", "FullAddress2"]
    assert rows[1] == ["26-000101", "46090.88542", "125 Oak Street"]
    assert rows[2] == ["26-000102", None, "N/A"]


def test_read_exports_tags_load_order_and_nulls(spark):
    root = tempfile.mkdtemp(prefix="run-exports-")
    os.makedirs(f"{root}/yearly")
    os.makedirs(f"{root}/monthly")
    make_workbook(f"{root}/yearly/2026_D001_CAD_ALL.xlsx")
    with open(f"{root}/monthly/2026_03_D001_CAD.csv", "w") as f:
        # Made-up rows for the test: a corrected copy of a yearly call and a new call.
        f.write("ReportNumberNew,Time of Call,FullAddress2\n26-000101,2026-03-09 21:15:00,9 Elm St\n"
                "26-000103,NULL,10 Elm St\n")
    open(f"{root}/monthly/empty.csv", "w").close()
    df = read_exports(spark, [f"{root}/yearly", f"{root}/monthly", f"{root}/missing"])
    assert set(df.columns) >= {"report_number_new", "time_of_call", "full_address_2", "source_file", "source_row"}
    rows = {(r.source_file, r.source_row): r for r in df.collect()}
    assert rows[("yearly/2026_D001_CAD_ALL.xlsx", 1)].time_of_call == "46090.88542"
    assert rows[("yearly/2026_D001_CAD_ALL.xlsx", 2)].full_address_2 is None
    assert rows[("monthly/2026_03_D001_CAD.csv", 2)].time_of_call is None
    first = dedup_calls(df.withColumn("district", F.lit("D001")))
    kept = {r.report_number_new: r.source_file for r in first.collect()}
    assert kept["26-000101"].startswith("yearly/")
    assert len(kept) == 3


def test_blocklist_csv_with_byte_order_mark(spark):
    import datetime as dt

    from blockwatch.sources.blocklist import coverage_end, listed_numbers, load_blocklist

    root = tempfile.mkdtemp(prefix="run-list-")
    with open(f"{root}/list.csv", "w", encoding="utf-8-sig") as f:
        # Made-up case numbers for the test.
        f.write("Case Number,source,source_date_end\n 26-000101 ,dv_case_extract,2026-03-31\n"
                "26-000101,dv_case_extract,2026-03-31\nN/A,,\n   ,dv_roster_supplement,2026-04-16\n"
                "26-000102a,dv_roster_supplement,2026-04-16\n")
    bl = load_blocklist(spark, f"{root}/list.csv")
    assert {r.case_number for r in listed_numbers(bl).collect()} == {"26-000101", "26-000102A"}
    row = coverage_end(bl).first()
    assert row.source_date_end == dt.date(2026, 4, 16) and row.n_rows == 5
