"""Workbook files: what is written reads back as the same rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from cargosight.operators import ingest as IN
from cargosight.sources.tables import CrmTables
from cargosight.sources.workbooks import _EPOCH, _serial_text, parse_workbook, read_workbooks, workbook_bytes, workbook_rows


def test_workbook_round_trip():
    # Invented sheet contents, with a blank line, accents, a date and numbers.
    customers = pd.DataFrame({"Mã KH": ["KH1", None, "KH3"], "Tên khách hàng": ["Đặng Hà", None, "A & <B>"],
                              "Ngày nhập liệu": [dt.date(2024, 4, 3), None, dt.date(1999, 12, 31)]})
    fees = pd.DataFrame({"Mã đơn hàng": ["DH1"], "Số tiền": [12.5]})
    data = workbook_bytes({"DS Khách Hàng": customers, "Chi tiết phí với một tên rất dài quá mức": fees})
    assert len("Chi tiết phí với một tên rất dài quá mức"[:31]) == 31
    rows = parse_workbook("w.xlsx", data)
    assert rows[0] == ("w.xlsx", "DS Khách Hàng", 2, ["Mã KH", "Tên khách hàng", "Ngày nhập liệu"],
                       ["KH1", "Đặng Hà", "2024-04-03"])
    # The blank line is left out; the next keeps its number.
    assert rows[1][2:] == (4, ["Mã KH", "Tên khách hàng", "Ngày nhập liệu"], ["KH3", "A & <B>", "1999-12-31"])
    long_name = "Chi tiết phí với một tên rất dài quá mức"
    assert rows[2] == ("w.xlsx", long_name[:31], 2, ["Mã đơn hàng", "Số tiền"], ["DH1", "12.5"])


def test_read_workbooks_feeds_the_import(spark, sf_dir, tmp_path):
    # Rebuild the sample workbooks as files from the raw rows, read them back, and import.
    t = CrmTables(spark, sf_dir)
    raw = t.raw_sheet.toPandas()
    for source, part in raw.groupby("source_file"):
        sheets = {}
        for sheet, rows in part.sort_values("row_no").groupby("sheet", sort=False):
            headers = list(rows["headers"].iloc[0])
            body = pd.DataFrame([list(c) for c in rows["cells"]], columns=range(len(headers)))
            body.columns = headers if len(set(headers)) == len(headers) else range(len(headers))
            sheets[sheet] = (headers, body)
        path = tmp_path / "books" / source
        path.parent.mkdir(parents=True, exist_ok=True)
        frames = {}
        for sheet, (headers, body) in sheets.items():
            body = body.copy()
            body.columns = headers
            frames[sheet] = body
        path.write_bytes(workbook_bytes(frames))
    base = "file:" + str(tmp_path / "books") + "/"
    back = read_workbooks(spark, str(tmp_path / "books"), relative_to=base)
    got = sorted((r.source_file, r.sheet, r.row_no, tuple(r.cells)) for r in back.collect())
    want = sorted((r.source_file, r.sheet, r.row_no, tuple(v or None for v in r.cells)) for r in t.raw_sheet.collect()
                  if any(r.cells))
    assert got == want
    # Blank lines, which files are read without, are no rejects then.
    stored = t.raw_sheet.filter("exists(cells, c -> c <> '')")
    ours, theirs = (IN.import_workbooks(rows, t.manifest, t.profiles).rejects.count() for rows in (back, stored))
    assert ours == theirs


def test_numbers_dates_and_files_that_are_no_workbooks(spark):
    # Invented cells: a large number, a fraction, a date with a time.
    frame = pd.DataFrame({"n": [1e21, 12.50, 1500.0], "when": [dt.datetime(2024, 4, 3, 6, 0), None, None]})
    files = spark.createDataFrame([("a.xlsx", workbook_bytes({"s": frame})), ("~lock", b"not a workbook")],
                                  "source_file string, content binary")
    rows = {(r.source_file, r.row_no): r.cells for r in workbook_rows(files).collect()}
    assert rows == {("a.xlsx", 2): ["1" + "0" * 21, "2024-04-03 06:00:00"], ("a.xlsx", 3): ["12.5", None],
                    ("a.xlsx", 4): ["1500", None], ("~lock", None): None}


def test_damaged_workbooks_do_not_stop_the_others(spark):
    # A made-up workbook with a broken part, and one with a date beyond the calendar.
    whole = workbook_bytes({"DS Khách Hàng": pd.DataFrame({"Tên khách hàng": ["An"] * 300, "Ngày nhập liệu": [dt.date(2024, 4, 3)] * 300})})
    broken = bytearray(whole)
    at = whole.index(b"xl/worksheets/sheet1.xml") + 60
    broken[at:at + 40] = bytes(range(40))
    files = spark.createDataFrame([("good", None, bytes(whole)), ("broken", None, bytes(broken)), ("text", None, b"no workbook")], "source_file string, owner_email string, content binary")
    found = {r.source_file: r.lines for r in workbook_rows(files).groupBy("source_file").agg({"sheet": "count"}).toDF("source_file", "lines").collect()}
    assert found == {"good": 300, "broken": 0, "text": 0}
    assert _serial_text("99999999999", _EPOCH) is None
