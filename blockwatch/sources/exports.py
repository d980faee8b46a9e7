"""Reading raw export folders (spreadsheets or CSV) into text tables.

Exports come as a yearly folder and a monthly folder of files.  Files are
listed with Spark's ``binaryFile`` source and decoded on the executors, one
file per row of a ``mapInPandas`` batch, so every cell stays text and each row
keeps its file name (``source_file`` as ``<folder>/<name>``) and 1-based row
number (``source_row``) — the load order that deduplication relies on.
Spreadsheet workbooks are read with the standard library (``zipfile`` and
``xml.etree``): the first tab, shared and inline strings, and cell
references.  Empty files are skipped; a folder that does not exist is skipped.
"""

from __future__ import annotations

import csv
import io
import os
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.session import materialize
from blockwatch.sources.tables import normalize_columns

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_TAB_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"([A-Z]+)(\d+)")
_MISSING = ("", "N/A", "NA", "NULL", "None", "#N/A", "nan", "NaN", "n/a", "null", "<NA>")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(book: zipfile.ZipFile) -> str:
    """The file of the workbook's first tab; file numbers tell nothing once tabs have been moved."""
    if {"xl/workbook.xml", "xl/_rels/workbook.xml.rels"} <= set(book.namelist()):
        tab = ElementTree.fromstring(book.read("xl/workbook.xml")).find("m:sheets/m:sheet", _NS)
        for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
            if tab is not None and link.get("Id") == tab.get(_TAB_LINK):
                target = link.get("Target", "")
                return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    names = sorted(n for n in book.namelist() if n.startswith("xl/worksheets/sheet") and n.endswith(".xml"))
    return "xl/worksheets/sheet1.xml" if "xl/worksheets/sheet1.xml" in names else names[0]


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of an .xlsx workbook as text (header row first)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            ref, kind = c.get("r", ""), c.get("t")
            m = _REF.match(ref)
            idx = _col_index(m.group(1)) if m else len(cells)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def csv_rows(content: bytes) -> list[list[str | None]]:
    text = content.decode("utf-8-sig")
    return [list(r) for r in csv.reader(io.StringIO(text))]


def _decode(null_tokens: tuple[str, ...]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_rows(content) if path.lower().endswith(".xlsx") else csv_rows(content)
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else f"column_{i}" for i, h in enumerate(rows[0])]
                folder, name = os.path.basename(os.path.dirname(path)), os.path.basename(path)
                out = []
                for n, r in enumerate(rows[1:], start=1):
                    vals = [None if (v is None or str(v).strip() in null_tokens) else str(v)
                            for v in (r + [None] * len(header))[: len(header)]]
                    out.append({"cells": dict(zip(header, vals)), "source_file": f"{folder}/{name}", "source_row": n})
                if out:
                    yield pd.DataFrame(out)
    return decode


def _files(spark: SparkSession, folders: list[str], pattern: str) -> DataFrame:
    """The files of those folders that Spark can find."""
    found = None
    for folder in folders:
        try:
            files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        found = files if found is None else found.unionByName(files)
    if found is None:
        raise FileNotFoundError(f"no export folder found among {folders}")
    return found


def with_district(exports: DataFrame, pattern: str = r"_([A-Z]\d+)_") -> DataFrame:
    """Takes the district from the file name where the exports have no such column."""
    if "district" in exports.columns:
        return exports
    return exports.withColumn("district", F.regexp_extract("source_file", pattern, 1))


def read_exports(spark: SparkSession, folders: list[str], pattern: str = "*.{xlsx,csv}",
                 null_tokens: tuple[str, ...] = _MISSING) -> DataFrame:
    """All export files of the given folders as one text table, headers normalized to snake_case.

    Cells equal to a missing-value token (``N/A``, ``NULL``, ``#N/A``...) become null.
    Fails when the folders hold no export rows.
    """
    files = _files(spark, folders, pattern).where(F.col("length") > 0).select("path", "content")
    rows = materialize(files.mapInPandas(_decode(null_tokens),
                                         "cells map<string,string>, source_file string, source_row bigint"))
    keys = [r[0] for r in rows.select(F.explode(F.map_keys("cells"))).distinct().collect()]
    if not keys:
        raise FileNotFoundError(f"no export file with rows found in {folders}")
    wide = rows.select(*[F.col("cells")[k].alias(k) for k in sorted(keys)], "source_file", "source_row")
    return normalize_columns(wide)


def export_file_sizes(spark: SparkSession, folders: list[str], pattern: str = "*.{xlsx,csv}") -> DataFrame:
    """File name and size of every export file, for coverage checks (small or empty files)."""
    return _files(spark, folders, pattern).select("path", "length")
