"""Spreadsheet workbooks (.xlsx) in and out.

``read_workbooks`` (a folder of files) and ``workbook_rows`` (a table of them) give
``raw_sheet`` rows (one row per spreadsheet row, with the sheet's header line), the
input of the import. A workbook is a zip of XML parts and cannot be split, so it is
parsed whole inside a task by ``mapInPandas``; nothing passes through the driver.

Text stays as stored and numbers become plain decimals; a number formatted as a date
becomes an ISO date (``yyyy-mm-dd``, with `` HH:MM:SS`` when it has a time). Missing
cells, empty text and errors are null, and lines without any value are left out.

``workbook_bytes`` writes a minimal workbook (inline strings, numbers, dates)
for exports; sheet names are cut to 31 characters.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight import schema as S

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
MAX_SHEET_NAME = 31


def _col_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    """A string's text without its formatting and reading aids; ``_x000A_`` stands for a character."""
    runs = [*node.iterfind("m:t", _NS), *node.iterfind("m:r/m:t", _NS)]
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in runs))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    styles = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _serial_text(value: str, epoch: dt.datetime) -> str | None:
    """A date cell as text; null beyond the calendar."""
    serial = float(value)
    if epoch == _EPOCH and 1 <= serial < 60:
        serial += 1  # spreadsheets count a 29 February 1900
    try:
        moment = epoch + dt.timedelta(seconds=round(serial * 86400))
    except OverflowError:
        return None
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(sep=" ")


def _number_text(value: str) -> str:
    """The shortest plain decimal of the stored double."""
    text = format(Decimal(repr(float(value))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _cell(c, shared: list[str], date_styles: set[int], epoch: dt.datetime) -> str | None:
    kind, v = c.get("t", "n"), c.find("m:v", _NS)
    if kind == "inlineStr":
        text = c.find("m:is", _NS)
        return _text(text) or None if text is not None else None
    if v is None or not v.text or kind == "e":
        return None
    if kind == "s":
        return shared[int(v.text)] or None
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind != "n":
        return v.text
    return _serial_text(v.text, epoch) if int(c.get("s", "0")) in date_styles else _number_text(v.text)


def parse_workbook(source_file: str, content: bytes) -> list[tuple]:
    """raw_sheet rows (source_file, sheet, row_no, headers, cells) of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    date_styles = _date_styles(z)
    rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    settings = book.find("m:workbookPr", _NS)
    epoch = _EPOCH_1904 if settings is not None and settings.get("date1904") in ("1", "true") else _EPOCH
    out = []
    for sheet in book.iterfind("m:sheets/m:sheet", _NS):
        target = rels[sheet.get(f"{{{_REL_NS}}}id")].lstrip("/")
        root = ET.fromstring(z.read(target if target.startswith("xl/") else f"xl/{target}"))
        headers: list[str | None] = []
        line = 0
        for row in root.iterfind("m:sheetData/m:row", _NS):
            line = int(row.get("r", line + 1))
            cells, col = {}, -1
            for c in row.iterfind("m:c", _NS):
                col = _col_index(c.get("r")) if c.get("r") else col + 1
                cells[col] = _cell(c, shared, date_styles, epoch)
            if line == 1:
                width = max((i + 1 for i, value in cells.items() if value is not None), default=0)
                headers = [cells.get(i) for i in range(width)]
                continue
            values = [cells.get(i) for i in range(len(headers))]
            if any(value is not None for value in values):
                out.append((source_file, sheet.get("name"), line, headers, values))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["source_file"], batch["content"]):
            try:
                rows = parse_workbook(name, bytes(content))
            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, LookupError, ValueError, ET.ParseError):
                rows = [(name, None, None, None, None)]
            frame = pd.DataFrame(rows, columns=["source_file", "sheet", "row_no", "headers", "cells"])
            yield frame.astype({"row_no": "Int64"})


def workbook_rows(files: DataFrame) -> DataFrame:
    """raw_sheet rows of workbook files (``source_file``, ``content``). A file that is no
    workbook gives one row with a null sheet."""
    return files.select("source_file", "content").mapInPandas(_parse_batches, schema=S.RAW_SHEET)


def read_workbooks(spark: SparkSession, path: str, relative_to: str = "") -> DataFrame:
    """raw_sheet rows of every ``.xlsx`` file under ``path`` (searched recursively).

    ``relative_to`` strips a leading path prefix (such as ``file:/data/``) from the
    file names, so they match the names used in the manifest. Files that are no
    workbooks are left out.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_replace("path", f"^\\Q{relative_to}\\E/*", "") if relative_to else F.col("path")
    return workbook_rows(files.select(name.alias("source_file"), "content")).filter(F.col("sheet").isNotNull())


# --- writing -------------------------------------------------------------------------------

def _cell_ref(col: int, line: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{line}"


def _esc(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;"))


def _cell_xml(value, ref: str) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NaT:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (dt.date, pd.Timestamp)) and not isinstance(value, str):
        moment = pd.Timestamp(value).to_pydatetime().replace(tzinfo=None)
        serial = (moment - _EPOCH).total_seconds() / 86400
        return f'<c r="{ref}" s="1"><v>{serial!r}</v></c>'
    if isinstance(value, (int, float)) or hasattr(value, "as_tuple"):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_esc(str(value))}</t></is></c>'


def workbook_bytes(sheets: dict[str, pd.DataFrame]) -> bytes:
    """A workbook with one sheet per frame: a header line, then the rows (no index column)."""
    buf = io.BytesIO()
    names = []
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for i, (name, frame) in enumerate(sheets.items(), start=1):
            names.append(name[:MAX_SHEET_NAME])
            lines = ['<row r="1">' + "".join(_cell_xml(str(h), _cell_ref(j, 1)) for j, h in enumerate(frame.columns))
                     + "</row>"]
            for k, row in enumerate(frame.itertuples(index=False, name=None), start=2):
                lines.append(f'<row r="{k}">' + "".join(_cell_xml(v, _cell_ref(j, k)) for j, v in enumerate(row))
                             + "</row>")
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<worksheet xmlns="{_NS["m"]}"><sheetData>{"".join(lines)}</sheetData></worksheet>')
        sheet_xml = "".join(f'<sheet name="{_esc(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_REL_NS}"><sheets>{sheet_xml}'
                                      f'</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{_REL_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(names) + 1))
        rels += f'<Relationship Id="rId{len(names) + 1}" Type="{_REL_NS}/styles" Target="styles.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{_NS["m"]}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
                   "</cellXfs></styleSheet>")
        z.writestr("_rels/.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{_REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
                   "</Relationships>")
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in range(1, len(names) + 1))
        z.writestr("[Content_Types].xml",
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" ContentType="application/'
                   'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   '<Override PartName="/xl/styles.xml" ContentType="application/'
                   'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
                   f"{overrides}</Types>")
    return buf.getvalue()
